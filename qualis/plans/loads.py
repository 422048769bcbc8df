"""ETL and ELT loads of the survey into catalog tables.

ETL cleans first and stores only ``etl.clean``. ELT stores the raw table
``elt.raw`` unchanged, reads it back from storage, cleans what it read and
stores ``elt.clean`` beside it. Both replace earlier content on rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qualis import schema as S
from qualis.functions.columns import numeric_columns
from qualis.operators.cleaning import clean
from qualis.operators.profiles import merge_profiles, profile_columns, profile_figures
from qualis.operators.profiling import categorical_levels
from qualis.operators.transforms import as_categorical, categorical_columns, encode_levels
from qualis.session import shared_folder
from qualis.sources.catalog import list_tables, read_parts, read_table, store_by_part, table_shapes, write_table
from qualis.sources.csvfiles import read_csv_export, write_csv
from qualis.sources.tables import read_survey

ETL_CLEAN = "etl.clean"
ELT_RAW = "elt.raw"
ELT_CLEAN = "elt.clean"
TYPED_SURVEY = "typed.survey_responses"
TYPED_LEVELS = "typed.survey_levels"
QUARTER_PROFILES = "profiles.survey_quarters"


def run_etl(raw: DataFrame, target: str = ETL_CLEAN) -> DataFrame:
    write_table(clean(raw, S.SURVEY_CLEANING), target)
    return read_table(raw.sparkSession, target)


def run_elt(raw: DataFrame, raw_target: str = ELT_RAW, clean_target: str = ELT_CLEAN) -> DataFrame:
    spark = raw.sparkSession
    write_table(raw, raw_target)
    stored = read_table(spark, raw_target)
    write_table(clean(stored, S.SURVEY_CLEANING), clean_target)
    return read_table(spark, clean_target)


def raw_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw survey as ``elt.raw`` and return what reads back."""
    write_table(read_survey(spark, data_dir), ELT_RAW)
    return read_table(spark, ELT_RAW)


def etl_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_etl(read_survey(spark, data_dir))


def elt_load_and_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_elt(read_survey(spark, data_dir))


def _both_loads(spark: SparkSession, data_dir: str) -> None:
    raw = read_survey(spark, data_dir)
    run_etl(raw)
    run_elt(raw)


def compare_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the three stored tables after both loads."""
    _both_loads(spark, data_dir)
    return table_shapes(spark, [ETL_CLEAN, ELT_RAW, ELT_CLEAN])


def list_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permanent tables of the etl and elt databases after both loads."""
    _both_loads(spark, data_dir)
    return list_tables(spark, ["etl", "elt"])


def categorize_survey(spark: SparkSession, data_dir: str, target: str = TYPED_SURVEY, levels_target: str = TYPED_LEVELS) -> DataFrame:
    """Store the raw survey with its categorical columns as integer codes, and the levels that decode them beside it."""
    typed = as_categorical(read_survey(spark, data_dir), S.CATEGORICAL_COLUMNS)
    write_table(categorical_levels(typed, categorical_columns(typed)), levels_target)
    write_table(encode_levels(typed, read_table(spark, levels_target)), target)
    return read_table(spark, target)


def quarterly_survey_profiles(spark: SparkSession, data_dir: str, target: str = QUARTER_PROFILES) -> DataFrame:
    """A stored profile of each quarter's numeric columns, and one of the whole survey derived from them.

    A rerun profiles only the quarters whose rows changed.
    """
    raw = read_survey(spark, data_dir)
    columns = numeric_columns(raw, exclude=(S.ID_COLUMN, "company_id"))
    store_by_part(raw.select("quarter", *columns), target, "quarter", lambda rows: profile_columns(rows, "quarter", columns))
    quarters = read_parts(spark, target)
    return profile_figures(quarters.unionByName(merge_profiles(quarters, "quarter", "all")), "quarter")


def survey_csv_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the raw survey as CSV files with a header below ``folder``, and return what reads back by path."""
    raw = read_survey(spark, data_dir)
    return read_csv_export(spark, write_csv(raw, folder or shared_folder(spark)), raw.schema)
