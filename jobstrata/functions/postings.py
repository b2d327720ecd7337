"""Column expressions for rows in the job schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobstrata.functions import pay
from jobstrata.functions.text import digest, is_blank
from jobstrata.functions.times import parse_iso
from jobstrata.schemas import JOB_FIELDS, SALARY_FIELDS

STATE_FIELDS = tuple(sorted(name for name in JOB_FIELDS if name != "id"))


def company_name() -> Column:
    """Return the nested company name aliased as ``company_name``."""
    return F.col("company.name").alias("company_name")


def flat_job_columns() -> list[Column]:
    """Return the job columns with the company struct flattened to its name."""
    return [company_name() if name == "company" else F.col(name) for name in JOB_FIELDS]


def country_or_unknown() -> Column:
    """Return the search country as recorded, or ``unknown`` if it is null."""
    return F.coalesce("country", F.lit("unknown")).alias("country")


def job_fingerprint() -> Column:
    """Return a 32-byte content hash for detecting changes between deliveries of a posting."""
    # Adding zero normalizes -0.0 to 0.0 so that both serialize identically.
    normalized_columns = {"company": F.col("company.name")} | {
        name: F.col(name) + 0.0 for name in SALARY_FIELDS
    }
    return digest(
        F.to_json(
            F.struct(
                *(
                    normalized_columns.get(name, F.col(name)).alias(name)
                    for name in STATE_FIELDS
                )
            )
        )
    )


def job_json() -> Column:
    """Serialize the job as compact single-line JSON, including null fields."""
    return F.to_json(F.struct(*JOB_FIELDS), {"ignoreNullFields": "false"})


def quality_failure_conditions() -> dict[str, Column]:
    """Return the row-level data quality checks by name. Each condition is true for rows that fail the check."""
    return {
        "missing_id": is_blank("id"),
        "missing_title": is_blank("title"),
        "missing_company": is_blank("company.name"),
        "invalid_date": F.col("published").isNotNull()
        & parse_iso("published").isNull(),
        "inverted_salary": pay.is_inverted(),
    }
