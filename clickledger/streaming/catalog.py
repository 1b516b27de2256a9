"""Registry of consumer classes, keyed by name."""

from clickledger.streaming import (
    alerts,
    append_only,
    bursts,
    hourly_facts,
    increments,
    matching,
    running_totals,
)
from clickledger.streaming.job import Consumer

CONSUMERS: dict[str, type[Consumer]] = {
    consumer.name: consumer
    for consumer in (
        hourly_facts.HourlyFactConsumer,
        hourly_facts.KeyedFactConsumer,
        hourly_facts.PlainTableConsumer,
        hourly_facts.ValidatedFactConsumer,
        running_totals.WatermarkedFactConsumer,
        running_totals.SlidingTrafficConsumer,
        running_totals.DistinctCountConsumer,
        running_totals.PartitionTotalsConsumer,
        increments.LateSplitConsumer,
        increments.DashboardConsumer,
        append_only.ClosedHourConsumer,
        append_only.DeduplicatingConsumer,
        append_only.ArchiveConsumer,
        bursts.ClickBurstConsumer,
        matching.ConversionMatchConsumer,
        alerts.SpendAlertConsumer,
        alerts.InactivityConsumer,
    )
}
