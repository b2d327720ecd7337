"""Registry of all jobs that run on a directory of feed tables, grouped by category."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from jobstrata.plans.gold import history, loading
from jobstrata.plans.ingestion import messages, polling, publishing, raw_files
from jobstrata.plans.lake import catalog, live, recovery, upkeep
from jobstrata.plans.market import companies, places, salaries, trends
from jobstrata.plans.matching import company_names, vacancies
from jobstrata.plans.models import forecast, roles, text_models
from jobstrata.plans.monitoring import quality, transport, volume
from jobstrata.plans.skills import combinations, demand, tagging
from jobstrata.streaming.analytics import (
    changes,
    company_counts,
    counters,
    enrichment,
    listings,
    trending,
)
from jobstrata.streaming.layers import feeds, gold, health, sinks

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Ingestion": (
        polling.ingest_api_to_topic,
        polling.poll_to_gold,
        polling.poll_to_country_silver,
        polling.rest_paged_scan,
        polling.unnest_pages,
        polling.union_feeds,
        publishing.publish_dumps,
        publishing.publish_keyed_messages,
        messages.parse_messages,
        messages.valid_jobs,
        messages.dead_letters,
        messages.dedupe_batch,
        messages.parse_skill_events,
        raw_files.dedupe_first,
        raw_files.dedupe_audit,
        raw_files.json_glob_scan,
    ),
    "Streams into the lake": (
        sinks.stream_fanout,
        sinks.stream_resume,
        sinks.bronze_sink,
        sinks.dead_letter_sink,
        sinks.silver_sink,
        gold.stream_gold_upsert,
        gold.stream_gold_newest_wins,
        gold.stream_database_upsert,
        feeds.stream_scan_replay,
        feeds.stream_scan_latest,
        feeds.skill_events_stream,
        feeds.serve_dead_letters,
    ),
    "Live results": (
        changes.stream_changed_jobs,
        counters.stream_ingest_counters,
        company_counts.stream_jobs_by_company,
        listings.stream_listing_sessions,
        trending.stream_trending_skills,
        enrichment.stream_job_skill_join,
    ),
    "Gold": (
        loading.gold_projection,
        loading.gold_rule_check,
        loading.gold_stage_load,
        loading.gold_upsert,
        loading.recent_gold,
        history.job_history,
        history.gold_daily_changes,
        history.gold_silver_reconciliation,
    ),
    "Lake": (
        catalog.lake_catalog,
        catalog.bronze_external_table,
        catalog.silver_external_table,
        catalog.silver_flat_view,
        catalog.silver_scan,
        catalog.preview_rows,
        catalog.layer_counts,
        recovery.rebuild_from_bronze,
        recovery.dead_letter_replay,
        recovery.silver_backfill,
        live.live_lake_sql,
        upkeep.silver_partitioned_write,
        upkeep.silver_compaction,
        upkeep.silver_retention,
        upkeep.silver_schema_upgrade,
    ),
    "Monitoring": (
        quality.quality_report,
        quality.quality_quarantine,
        quality.dead_letter_triage,
        quality.schema_drift_report,
        polling.ingestion_run_report,
        transport.api_error_rates,
        transport.consumer_lag,
        transport.offset_gaps,
        health.stream_health_metrics,
        volume.freshness_lag,
        volume.ingest_volume_alerts,
        volume.approx_distinct_jobs,
        volume.approx_top_redelivered,
    ),
    "Market": (
        companies.jobs_by_company,
        companies.top_companies,
        companies.distinct_jobs_by_company,
        companies.serve_company_counts,
        companies.top_companies_by_location,
        companies.dashboard_cube,
        places.jobs_by_country,
        places.remote_vs_onsite,
        places.area_rollup,
        salaries.salary_ranges,
        salaries.approx_salary_quantiles,
        trends.posting_trend,
        trends.open_jobs_per_day,
        trends.listing_survival,
    ),
    "Skills": (
        tagging.skill_flags,
        tagging.skill_serving_table,
        tagging.skill_term_tags,
        demand.skill_demand_trend,
        demand.skill_salary_premium,
        demand.skill_source_agreement,
        combinations.skill_pairs,
        combinations.skill_bundles,
        combinations.similar_jobs,
    ),
    "Matching": (
        vacancies.repost_clusters,
        vacancies.cross_feed_matches,
        company_names.company_name_clusters,
    ),
    "Models": (
        text_models.salary_estimate,
        text_models.remote_classifier,
        text_models.category_classifier,
        roles.role_clusters,
        forecast.posting_forecast,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return job.__doc__.partition("\n")[0]
