"""Jobs that merge the country and industry reference lookups into survey results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualis import schema as S
from qualis.operators import aggregates as A
from qualis.operators import lookups as L
from qualis.plans.survey import shared_clean_survey
from qualis.sources.tables import read_survey, read_table


def country_adoption_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-adoption rate per survey country beside the country's readiness index and GDP."""
    rates = A.rate_by_group(shared_clean_survey(spark, data_dir), "country", S.TARGET_COLUMN).drop("rank")
    index = read_table(spark, data_dir, "country_index")
    out = L.attach_lookup(rates, "country", index, "country", ["ai_readiness_index", "gdp_per_capita_usd"])
    return out.select("country", "responses", "high_adoption_responses", "rate", "matched",
                      "ai_readiness_index", "gdp_per_capita_usd")


def industry_benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean adoption rate per survey industry against the external industry benchmark."""
    prof = A.group_profile(shared_clean_survey(spark, data_dir), "industry", ["ai_adoption_rate"])
    prof = prof.withColumnRenamed("ai_adoption_rate", "mean_adoption_rate")
    bench = read_table(spark, data_dir, "industry_summary")
    out = L.attach_lookup(prof, "industry", bench, "industry", ["benchmark_adoption_rate"])
    return out.select("industry", "responses", "mean_adoption_rate", "benchmark_adoption_rate",
                      (F.col("mean_adoption_rate") - F.col("benchmark_adoption_rate")).alias("difference"))


def unmatched_lookup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey country and industry spellings without an exact lookup match, and their normalised match."""
    raw = read_survey(spark, data_dir)
    countries = L.unmatched_values(raw, "country", read_table(spark, data_dir, "country_index"), "country")
    industries = L.unmatched_values(raw, "industry", read_table(spark, data_dir, "industry_summary"), "industry")
    return countries.unionByName(industries)


def survey_with_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned response with its country's and its industry's reference figures, whatever the spelling."""
    countries = read_table(spark, data_dir, "country_index").withColumnsRenamed({"country": "index_country", "region": "index_region"})
    industries = read_table(spark, data_dir, "industry_summary").withColumnRenamed("industry", "summary_industry")
    merged = L.attach_lookup_by_spelling(shared_clean_survey(spark, data_dir), "country", countries, "index_country")
    return L.attach_lookup_by_spelling(merged, "industry", industries, "summary_industry")


def misspelt_lookup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey countries and industries that match no lookup entry, with the entries that they probably mean."""
    raw = read_survey(spark, data_dir)
    countries = L.misspelt_values(raw, "country", read_table(spark, data_dir, "country_index"), "country")
    return countries.unionByName(L.misspelt_values(raw, "industry", read_table(spark, data_dir, "industry_summary"), "industry"))
