"""Column expressions for matching skills in job descriptions and normalizing the skill arrays of skill events."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobstrata.functions.text import contains_words

# Default skills to search for in job descriptions.
CORE_SKILLS = ("Python", "SQL", "Java", "Spark", "AWS")


def skill_flag_columns(
    text: Column | str, skills: Sequence[str] = CORE_SKILLS
) -> dict[str, Column]:
    """Return a ``requires_<skill>`` flag per skill, null for null text. Dots and spaces in names become underscores."""
    column_names = (
        "requires_" + re.sub("[. ]", "_", skill.lower()) for skill in skills
    )
    return dict(zip(column_names, contains_words(text, skills)))


def match_skills(text: Column | str, skills: Sequence[str] = CORE_SKILLS) -> Column:
    """Return an array of ``(skill, is_asked)`` structs, where ``is_asked`` is true if the text mentions the skill.

    Expand it with ``inline_outer``. With plain ``inline``, Spark adds a filter that searches the text again.
    """
    match_flags = F.array(*contains_words(text, skills))
    return F.arrays_zip(
        F.lit(list(skills)).alias("skill"), match_flags.alias("is_asked")
    )


def normalize_skills(skills: Column | str) -> Column:
    """Trim, lowercase and deduplicate an array of skills, dropping nulls and empty strings."""
    names = F.transform(skills, lambda skill: F.lower(F.trim(skill)))
    return F.array_distinct(F.filter(names, lambda name: name != ""))
