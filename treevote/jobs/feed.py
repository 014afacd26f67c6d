"""Jobs over the live detector feed: streaming scoring, dedupe and monitoring, plus batch checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treevote.jobs.models import FEED_CONFIG_ID
from treevote.operators import drift
from treevote.session import new_output_dir, read_table
from treevote.sources import collisions, tree_models
from treevote.streaming import feed


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return tree_models.ensemble(read_table(spark, data_dir, "tree_models"), FEED_CONFIG_ID)


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid event scored once by the stored feed ensemble, read back from the score table."""
    out = new_output_dir(spark, "feed_scores")
    feed.score_feed(feed.read_feed(spark, data_dir), _members(spark, data_dir), out)
    return feed.read_scores(spark, out)


def stream_dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's first arrival with its copy count, deduplicated as the feed streams in."""
    out = new_output_dir(spark, "feed_dedupe")
    feed.dedupe_feed(feed.read_feed(spark, data_dir), out)
    return feed.read_deduped(spark, out)


def stream_hourly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the feed ensemble per site and event-time hour, late arrivals counted apart."""
    out = new_output_dir(spark, "feed_hourly")
    feed.hourly_accuracy(feed.read_feed(spark, data_dir), _members(spark, data_dir), out)
    return feed.read_hourly(spark, out)


def stream_site_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving rows, distinct events, labelled and late rows per site and arrival hour."""
    out = new_output_dir(spark, "feed_volume")
    feed.site_volume(feed.read_feed(spark, data_dir), out)
    return feed.read_site_volume(spark, out)


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """First problem of every feed row: features, clock or redelivery."""
    return feed.validate_feed(read_table(spark, data_dir, "detector_feed"))


def approx_distinct_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct events per site, exact for small counts."""
    return feed.approx_distinct_events(read_table(spark, data_dir, "detector_feed"))


def feed_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each site's events have moved from the training examples, by feature, to know when to train again."""
    events = feed.first_valid_events(read_table(spark, data_dir, "detector_feed"))
    return drift.feature_drift(events, collisions.examples(read_table(spark, data_dir, "collisions")), by="site")
