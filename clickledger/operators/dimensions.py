"""Lookups and data quality checks for the job and publisher dimension tables.

Either table may contain duplicate ids, so each is deduplicated before a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from clickledger.functions.measures import total
from clickledger.operators.keyed import join_lookup


def build_job_company_lookup(jobs: DataFrame) -> DataFrame:
    """Map each `job_id` to its `company_id`, taking the minimum if its rows conflict."""
    return jobs.groupBy(col("id").alias("job_id")).agg(
        F.min("company_id").alias("company_id")
    )


def with_company(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Set `company_id` from the job table. Rows with an unknown or null job get a null company."""
    return join_lookup(
        df.drop("company_id"), build_job_company_lookup(jobs), ["job_id"]
    )


def backfill_missing_companies(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Fill null company ids from the job table and flag the filled rows as `backfilled`."""
    has_company = col("company_id").isNotNull()
    enriched = with_company(df.filter(~has_company), jobs).withColumn(
        "backfilled", has_company
    )
    return (
        df.filter(has_company)
        .withColumn("backfilled", lit(False))
        .unionByName(enriched)
    )


def filter_unknown_jobs(df: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return rows whose `job_id` is null or missing from the job table."""
    job_ids = jobs.select(col("id").alias("job_id")).distinct()
    return join_lookup(df, job_ids, ["job_id"], "left_anti")


def build_publisher_lookup(publishers: DataFrame) -> DataFrame:
    """Return each distinct `publisher_id` in the publisher table, with `listed` set to true."""
    ids = publishers.select(col("id").alias("publisher_id")).distinct()
    return ids.withColumn("listed", lit(True))


def id_domains(jobs: DataFrame, publishers: DataFrame) -> DataFrame:
    """Weight job, campaign and group ids by their job row count. Publisher ids get weight 1."""
    id_kinds = {"id": "job", "campaign_id": "campaign", "group_id": "group"}
    job_weights = (
        jobs.withColumnsRenamed(id_kinds)
        .unpivot([], list(id_kinds.values()), "id_kind", "id_value")
        .filter(col("id_value").isNotNull())
        .groupBy("id_kind", "id_value")
        .agg(count("*").alias("weight"))
    )
    publisher_weights = build_publisher_lookup(publishers).select(
        lit("publisher").alias("id_kind"),
        col("publisher_id").alias("id_value"),
        lit(1).alias("weight"),
    )
    return job_weights.unionByName(publisher_weights)


def profile_master_tables(
    jobs: DataFrame, publishers: DataFrame, min_jobs: int
) -> DataFrame:
    """Summarize both tables in one row: row counts, and duplicates and nulls that affect joins."""
    null_counts = {
        f"null_{kind}_rows": f"{kind}_id" for kind in ("campaign", "group", "company")
    }
    per_job = jobs.groupBy("id").agg(
        count("*").alias("job_rows"),
        (F.min("company_id") != F.max("company_id")).alias("conflicting"),
        *[
            count_if(col(column).isNull()).alias(name)
            for name, column in null_counts.items()
        ],
    )
    per_publisher = publishers.groupBy("id").agg(count("*").alias("publisher_rows"))
    return (
        per_job.unionByName(per_publisher, allowMissingColumns=True)
        .agg(
            total("job_rows").alias("job_rows"),
            count("job_rows").alias("distinct_jobs"),
            count_if(col("job_rows") > 1).alias("repeated_jobs"),
            count_if("conflicting").alias("conflicting_jobs"),
            *[total(name).alias(name) for name in null_counts],
            total("publisher_rows").alias("publisher_rows"),
            count("publisher_rows").alias("distinct_publishers"),
        )
        .withColumn("passed", col("job_rows") >= min_jobs)
    )


def count_dimension_mismatches(
    events: DataFrame, jobs: DataFrame, publishers: DataFrame
) -> DataFrame:
    """Count each known job's events whose campaign, group or publisher has no dimension match."""
    job_dim = jobs.withColumnRenamed("id", "job_id")
    placements = (
        events.filter(col("job_id").isNotNull())
        .groupBy("job_id", "campaign_id", "group_id", "publisher_id")
        .agg(count("*").alias("event_rows"))
    )
    for column, flag in (("campaign_id", "own_campaign"), ("group_id", "own_group")):
        lookup = job_dim.select("job_id", column).distinct().withColumn(flag, lit(True))
        placements = join_lookup(
            placements, lookup, ["job_id", column], nulls_match=True
        )
    placements = join_lookup(
        placements, build_publisher_lookup(publishers), ["publisher_id"]
    )

    def count_unmatched(flag: str) -> Column:
        return total(when(col(flag).isNull(), col("event_rows")))

    per_job = placements.groupBy("job_id").agg(
        F.sum("event_rows").alias("event_rows"),
        count_unmatched("own_campaign").alias("other_campaign"),
        count_unmatched("own_group").alias("other_group"),
        count_unmatched("listed").alias("unknown_publisher"),
    )
    return per_job.join(job_dim.select("job_id").distinct(), "job_id")
