"""Click burst detection per job and publisher."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window, zeroifnull

from clickledger.functions.columns import all_not_null
from clickledger.functions.measures import is_track
from clickledger.operators.events import filter_on_time_events
from clickledger.streaming.append_only import WATERMARK_DELAY, AppendingConsumer


class ClickBurstConsumer(AppendingConsumer):
    """Detects bursts of closely spaced on-time clicks using session windows.

    A burst is emitted and evicted from state once no on-time click can extend its session.
    """

    name = "click_bursts"
    fields = {
        "job_id": "bigint",
        "publisher_id": "bigint",
        "first_click": "timestamp",
        "last_click": "timestamp",
        "clicks": "bigint",
        "spend": "double",
    }
    # Merge sessions within each partition first, so each task shuffles one row per burst.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    longest_gap = "60 seconds"
    minimum_clicks = 10

    def transform(self, stream_df: DataFrame) -> DataFrame:
        sessions_df = (
            filter_on_time_events(stream_df)
            .filter(is_track("click") & all_not_null("job_id", "publisher_id"))
            .withWatermark("event_time", WATERMARK_DELAY)
            .groupBy(
                session_window("event_time", self.longest_gap), "job_id", "publisher_id"
            )
            # Match the state store's column names so `_bursts` also works on open sessions.
            .agg(
                F.min("event_time").alias("min"),
                F.max("event_time").alias("max"),
                count("*").alias("count"),
                F.sum("bid").alias("sum"),
            )
        )
        return self._bursts(sessions_df)

    def result(self) -> DataFrame:
        """Return the closed bursts plus those still open in the state store."""
        closed_df = super().result()
        if not (self.checkpoint / "commits").names():
            return closed_df
        state_df = self.spark.read.format("statestore").load(self.checkpoint.path)
        return closed_df.unionByName(self._bursts(state_df.select("value.*")))

    def _bursts(self, sessions_df: DataFrame) -> DataFrame:
        return sessions_df.filter(col("count") >= self.minimum_clicks).select(
            "job_id",
            "publisher_id",
            col("min").alias("first_click"),
            col("max").alias("last_click"),
            col("count").alias("clicks"),
            zeroifnull("sum").cast("double").alias("spend"),
        )
