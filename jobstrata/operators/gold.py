"""Gold layer schema and validation rules: unique ids, non-null titles and decimal salaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from jobstrata.functions.postings import company_name
from jobstrata.functions.text import digest
from jobstrata.functions.times import parse_iso
from jobstrata.operators.dedupe import last_per_key
from jobstrata.schemas import DELIVERY_ORDER, GOLD_ATTRIBUTES, MONEY_TYPE, SALARY_FIELDS

# Job fields that are renamed in Gold.
GOLD_COLUMN_MAPPING = {
    "title": "job_title",
    "location": "location_name",
    "description": "job_description",
}


def is_valid_for_gold(strict: bool = False) -> Column:
    """Check that a job's id and title are non-null; empty strings are valid. With ``strict``, invalid rows raise."""
    is_valid = F.col("id").isNotNull() & F.col("title").isNotNull()
    if not strict:
        return is_valid
    return F.when(is_valid, True).otherwise(
        F.raise_error(F.format_string("Job %s lacks an id or a title", "id"))
    )


def split_by_gold_rules(
    jobs: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split jobs into valid and rejected rows, so that one bad row cannot fail a batch unless ``strict`` is set."""
    return jobs.filter(is_valid_for_gold(strict)), jobs.filter(
        ~is_valid_for_gold(strict)
    )


def to_gold_columns(jobs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the id and the nine Gold attributes, followed by ``extra_cols``. Salaries remain doubles."""
    typed = jobs.withColumns(
        {"published": parse_iso("published"), "company_name": company_name()}
    )
    return typed.withColumnsRenamed(GOLD_COLUMN_MAPPING).select(
        "id", *GOLD_ATTRIBUTES, *extra_cols
    )


def with_decimal_salaries(
    df: DataFrame, decimal_type: DecimalType = MONEY_TYPE
) -> DataFrame:
    """Cast salaries to decimals for storage in Gold. Values that do not fit become null."""
    return df.withColumns(
        {name: F.col(name).try_cast(decimal_type) for name in SALARY_FIELDS}
    )


def with_double_salaries(gold: DataFrame) -> DataFrame:
    """Cast salaries to doubles for reporting."""
    return gold.withColumns(
        {name: F.col(name).cast("double") for name in SALARY_FIELDS}
    )


def get_latest_deliveries(silver: DataFrame) -> DataFrame:
    """Return the latest valid Silver delivery per id, with the Gold columns and the delivery order columns."""
    valid, _ = split_by_gold_rules(silver)
    latest = last_per_key(valid.drop("country", "has_remote"), ["id"], DELIVERY_ORDER)
    return to_gold_columns(latest, *DELIVERY_ORDER)


def gold_state() -> Column:
    """Build a compact struct for change detection: equal for two Gold rows exactly when all their attributes match."""
    return F.struct(
        *(
            digest(name).alias(name) if name == "job_description" else name
            for name in GOLD_ATTRIBUTES
        )
    )
