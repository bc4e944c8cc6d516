"""Directory layout for jobs that share an output root."""

from __future__ import annotations

from dataclasses import dataclass

from seriesflow.models.regressors import FOREST, LINEAR

# Model and prediction directory names, keyed by model type.
_MODEL_FOLDERS = {LINEAR: "pm25_lr_model", FOREST: "pm25_rf_model"}
_PREDICTION_TABLES = {LINEAR: "predictions", FOREST: "predictions_rf"}


def model_path(model_dir: str, model_type: str) -> str:
    return f"{model_dir}/{_MODEL_FOLDERS[model_type]}"


def predictions_path(output_dir: str, model_type: str) -> str:
    return f"{output_dir}/{_PREDICTION_TABLES[model_type]}"


@dataclass(frozen=True)
class OutputLayout:
    """Dataset and model paths under an output root."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def clean(self) -> str:
        return f"{self.root}/pm25_clean"

    @property
    def hourly(self) -> str:
        return f"{self.root}/pm25_hourly"

    @property
    def sensor_days(self) -> str:
        return f"{self.root}/sensor_days"

    @property
    def statistics(self) -> str:
        return f"{self.root}/eda"

    @property
    def features(self) -> str:
        return f"{self.root}/features"

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    @property
    def metrics(self) -> str:
        return f"{self.root}/model_metrics"
