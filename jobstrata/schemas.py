"""The record shapes that the feeds send and the lake stores."""

from pyspark.sql.types import ArrayType, DataType, DecimalType, StringType, StructType


def build_struct(**fields: DataType | str) -> StructType:
    """A struct of nullable fields. Unlike a DDL string, it can be built before there is a session."""
    schema = StructType()
    for name, kind in fields.items():
        schema.add(name, kind)
    return schema


# The fields of a posting as the search API sends them.
JOB = build_struct(
    id="string",
    title="string",
    location="string",
    published="string",
    description="string",
    application_url="string",
    has_remote="boolean",
    salary_min="double",
    salary_max="double",
    salary_currency="string",
    company=build_struct(name="string"),
)
JOB_FIELDS = tuple(JOB.fieldNames())
SALARY_FIELDS = ("salary_min", "salary_max")

# What Silver records about each delivery of a job.
DELIVERY_SCHEMA = build_struct(
    delivery_id="long", ingested_at="timestamp", country="string"
)
DELIVERY_FIELDS = tuple(DELIVERY_SCHEMA.fieldNames())

# What the stream adds to that: the message that a row came from, and the date of its partition.
STREAM_METADATA_SCHEMA = build_struct(
    partition_id="long", msg_offset="long", ingestion_date="date"
)
SILVER_PARTITION_COLUMNS = ("country", "ingestion_date")

# The fields of an event on the skill topic. Its timestamp is in epoch seconds.
SKILL_EVENT_SCHEMA = build_struct(
    job_id="string", title="string", skills=ArrayType(StringType()), timestamp="double"
)

# The fields that jobs use of an advert from the older feed.
ADVERT_SCHEMA = build_struct(
    id="string",
    title="string",
    description="string",
    created="string",
    redirect_url="string",
    contract_type="string",
    contract_time="string",
    salary_is_predicted="string",
    salary_min="double",
    salary_max="double",
    latitude="double",
    longitude="double",
    location=build_struct(area=ArrayType(StringType()), display_name="string"),
    company=build_struct(display_name="string"),
    category=build_struct(tag="string"),
)

MESSAGE_SCHEMA = build_struct(
    partition_id="long", msg_offset="long", arrived_at="timestamp", payload="binary"
)

MONEY_TYPE = DecimalType(38, 6)

# The columns of the serving table, which dashboards rely on.
GOLD_SCHEMA = build_struct(
    id="string",
    job_title="string",
    location_name="string",
    published="timestamp",
    job_description="string",
    application_url="string",
    company_name="string",
    salary_min=MONEY_TYPE,
    salary_max=MONEY_TYPE,
    salary_currency="string",
    updated_at="timestamp",
)
GOLD_FIELDS = tuple(GOLD_SCHEMA.fieldNames())
GOLD_ATTRIBUTES = tuple(
    name for name in GOLD_FIELDS if name not in ("id", "updated_at")
)

# What identifies a topic message, and the total orders of messages and of Silver deliveries.
MESSAGE_KEY = ("partition_id", "msg_offset")
ARRIVAL_ORDER = ("arrived_at", "partition_id", "msg_offset")
DELIVERY_ORDER = ("ingested_at", "delivery_id")


def select_fields(schema: StructType, *names: str) -> StructType:
    """The named fields of ``schema``, or all of them if none is named."""
    return StructType([schema[name] for name in names or schema.fieldNames()])


def merge_schemas(base: StructType, declared: StructType) -> StructType:
    """``declared``, followed at every level by the fields that only ``base`` has.

    Fields whose names differ only in case cannot be columns of one table, so the first one stays.
    """
    merged = StructType()
    for field in declared:
        other = base[field.name].dataType if field.name in base.fieldNames() else None
        nested = isinstance(field.dataType, StructType) and isinstance(
            other, StructType
        )
        merged.add(
            field.name,
            merge_schemas(other, field.dataType) if nested else field.dataType,
        )
    for field in base:
        if field.name.lower() not in {name.lower() for name in merged.fieldNames()}:
            merged.add(field)
    return merged
