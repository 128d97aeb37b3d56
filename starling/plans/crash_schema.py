"""The road-crash record layout: column lists, declared text lengths and the
star description. Every generic operator takes these as parameters."""

from __future__ import annotations

from pyspark.sql import types as T

from starling.operators.star import Dimension, StarSpec

# The 24 source columns, in source order.
SOURCE_COLUMNS = (
    "crash_date", "traffic_control_device", "weather_condition", "lighting_condition",
    "first_crash_type", "trafficway_type", "alignment", "roadway_surface_cond", "road_defect",
    "crash_type", "intersection_related_i", "damage", "prim_contributory_cause", "num_units",
    "most_severe_injury", "injuries_total", "injuries_fatal", "injuries_incapacitating",
    "injuries_non_incapacitating", "injuries_reported_not_evident", "injuries_no_indication",
    "crash_hour", "crash_day_of_week", "crash_month",
)

TEXT_COLUMNS = (
    "traffic_control_device", "weather_condition", "lighting_condition", "first_crash_type",
    "trafficway_type", "alignment", "roadway_surface_cond", "road_defect", "crash_type",
    "intersection_related_i", "damage", "prim_contributory_cause", "most_severe_injury",
)

INJURY_COLUMNS = (
    "injuries_total", "injuries_fatal", "injuries_incapacitating", "injuries_non_incapacitating",
    "injuries_reported_not_evident", "injuries_no_indication",
)

INT_COLUMNS = ("num_units", "crash_hour", "crash_day_of_week", "crash_month")

# Numeric source columns, in source order.
NUMERIC_COLUMNS = ("num_units",) + INJURY_COLUMNS + ("crash_hour", "crash_day_of_week", "crash_month")

# Text and numeric source columns (everything but crash_date), in source order.
PROFILED_COLUMNS = tuple(c for c in SOURCE_COLUMNS if c != "crash_date")

LANDING_COLUMNS = ("source_file", "line_no")
RAW_COLUMNS = SOURCE_COLUMNS + LANDING_COLUMNS

# Declared text lengths of the typed raw table; other text columns hold 100 characters.
DECLARED_LENGTHS = {"intersection_related_i": 10, "road_defect": 50, "prim_contributory_cause": 255}
DEFAULT_TEXT_LENGTH = 100

# Text columns the cleaner normalises when present.
NORMALIZED_COLUMNS = ("weather_condition", "road_condition", "light_condition")


def declared_length(column: str) -> int:
    return DECLARED_LENGTHS.get(column, DEFAULT_TEXT_LENGTH)


def _spark_type(column: str) -> T.DataType:
    if column == "crash_date":
        return T.TimestampNTZType()
    if column in INJURY_COLUMNS:
        return T.DoubleType()
    if column in INT_COLUMNS:
        return T.IntegerType()
    return T.StringType()


RAW_SCHEMA = T.StructType(
    [T.StructField(c, _spark_type(c)) for c in SOURCE_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
)

CLEAN_COLUMNS = tuple(c for c in SOURCE_COLUMNS if c not in ("crash_date", "damage")) + (
    "crash_year", "crash_day_of_month", "damage_min", "damage_max")

CLEAN_SCHEMA = T.StructType(
    [T.StructField(c, _spark_type(c)) for c in SOURCE_COLUMNS if c not in ("crash_date", "damage")]
    + [T.StructField("crash_year", T.IntegerType()), T.StructField("crash_day_of_month", T.IntegerType()),
       T.StructField("damage_min", T.DoubleType()), T.StructField("damage_max", T.DoubleType())]
)

# The crash star: five dimensions and one fact.
CRASH_STAR = StarSpec(
    dimensions=(
        Dimension("dim_lesion", "id_lesion", ("most_severe_injury",)),
        Dimension("dim_causa", "id_causa", ("prim_contributory_cause",)),
        Dimension("dim_trafico", "id_trafico", ("intersection_related_i", "traffic_control_device", "trafficway_type")),
        Dimension("dim_clima", "id_clima", ("lighting_condition", "roadway_surface_cond", "weather_condition")),
        Dimension("dim_tiempo", "id_tiempo", ("crash_day_of_week", "crash_hour", "crash_month", "crash_year")),
    ),
    fact="hechos_accidentes",
    fact_id="id",
    # Fact columns after the id, in table order; measures are cast to these types.
    fact_columns=(
        ("crash_type", "string"), ("first_crash_type", "string"),
        ("id_causa", "bigint"), ("id_clima", "bigint"), ("id_lesion", "bigint"),
        ("id_tiempo", "bigint"), ("id_trafico", "bigint"),
        ("num_units", "int"), ("injuries_total", "int"), ("injuries_fatal", "int"),
        ("injuries_incapacitating", "int"), ("injuries_non_incapacitating", "int"),
        ("injuries_reported_not_evident", "int"), ("injuries_no_indication", "int"),
        ("crash_day_of_month", "int"), ("damage_min", "double"), ("damage_max", "double"),
    ),
)
