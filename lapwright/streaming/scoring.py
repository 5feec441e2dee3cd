"""Score a stream of lap features with a saved model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lapwright.models.dataset import NUMERIC
from lapwright.models.lap_time_model import LapTimeModel
from lapwright.schemas import LAP_KEY, LAP_TIME
from lapwright.sources.scratch import scratch_path
from lapwright.streaming.live_table import AppendedTable


@dataclass(frozen=True)
class LiveScores(AppendedTable):
    """Live table of predictions and residuals for laps with no missing numeric features."""

    model_path: str

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Score with a snapshot of the model, so that overwriting the model path only takes effect on restart.
        snapshot_path = scratch_path(self.spark, "model")
        LapTimeModel.load(self.spark, self.model_path).save(self.spark, snapshot_path)
        scored_laps = LapTimeModel.load(self.spark, snapshot_path).score(
            stream.dropna(subset=NUMERIC)
        )
        return scored_laps.select(*LAP_KEY, LAP_TIME, "prediction", "residual")
