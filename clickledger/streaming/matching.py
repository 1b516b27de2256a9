"""Match conversions to preceding clicks within a lookback window."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds, when

from clickledger.functions.measures import is_track
from clickledger.functions.times import MINUTE
from clickledger.operators.attribution import with_recent_clicks
from clickledger.operators.events import LATENESS_LIMIT_SECONDS, filter_on_time_events
from clickledger.schema import MESSAGE_ID, Fields
from clickledger.session import cached
from clickledger.sinks.snapshots import SnapshotTable
from clickledger.streaming.append_only import AppendingConsumer

MATCH_FIELDS: Fields = {
    "job_id": "bigint",
    "publisher_id": "bigint",
    "event_time": "timestamp",
}
CONVERSION: Fields = MESSAGE_ID | MATCH_FIELDS

# Each row is either a single conversion or a per-second click count with a null message ID.
ACTIVITY: Fields = CONVERSION | {"clicks": "bigint"}


class ConversionMatchConsumer(AppendingConsumer):
    """Counts clicks for the same job and publisher in the 30 minutes before each conversion.

    A stream-stream join would emit a row per matching click, or clicks times conversions for a
    hot key. Instead, a state table carries recent per-second click counts between batches, along
    with pending conversions that could still match an on-time click.
    """

    name = "conversion_matches"
    fields = CONVERSION | {"matched_clicks": "bigint", "last_click_time": "timestamp"}

    look_back = 30 * MINUTE

    @cached_property
    def recent(self) -> SnapshotTable:
        return self.carry_over(ACTIVITY)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_click = is_track("click")
        is_conversion = is_track("conversion")
        message_id_cols = [
            when(is_conversion, col(name)).alias(name) for name in MESSAGE_ID
        ]
        clicks_col = when(is_click, lit(1).cast("bigint")).alias("clicks")
        events_df = filter_on_time_events(stream_df).filter(is_click | is_conversion)
        return events_df.select(*message_id_cols, *MATCH_FIELDS, clicks_col)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> int:
        combined_df = batch_df.unionByName(self.recent.read(before=batch_id))
        with cached(
            combined_df.groupBy(*CONVERSION).agg(F.sum("clicks").alias("clicks"))
        ) as activity_df:
            event_seconds = unix_seconds("event_time")
            (max_event_seconds,) = activity_df.agg(F.max(event_seconds)).first()
            if max_event_seconds is None:
                return 0
            # Any future message with an event time before this watermark is late.
            watermark = max_event_seconds - LATENESS_LIMIT_SECONDS
            state_cutoff = when(_is_conversion(), watermark).otherwise(
                watermark - self.look_back
            )
            self.recent.publish(
                activity_df.filter(event_seconds >= state_cutoff), batch_id
            )
            return super().write_batch(
                self._matched(activity_df.filter(event_seconds < watermark)), batch_id
            )

    def result(self) -> DataFrame:
        """Return finalized conversions plus pending ones with the clicks matched so far."""
        return super().result().unionByName(self._matched(self.recent.read()))

    def _matched(self, activity_df: DataFrame) -> DataFrame:
        conversions_df = activity_df.filter(_is_conversion()).select(*CONVERSION)
        return with_recent_clicks(
            conversions_df, activity_df.filter(~_is_conversion()), self.look_back
        )


def _is_conversion() -> Column:
    return col("msg_offset").isNotNull()
