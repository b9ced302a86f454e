"""Jobs without interval-level output stage only the columns their models need."""

import pytest

from spotrisk.plans import models

JOBS = [
    models.feature_importance,
    models.tune_spike_model,
    models.forecast_threshold_tuning,
    models.onset_warning_quality,
]


class ColumnsCaptured(Exception):
    """Raised to abort a job once the columns it would stage have been captured."""


@pytest.mark.parametrize("job", JOBS)
def test_staging_excludes_region_and_rrp_columns(spark, small_dir, monkeypatch, job):
    def capture_columns(df):
        raise ColumnsCaptured(*df.columns)

    monkeypatch.setattr(models, "staged_briefly", capture_columns)
    with pytest.raises(ColumnsCaptured) as exc_info:
        job(spark, small_dir)
    assert {"region", "rrp", "settlement_date", "is_spike"} & set(
        exc_info.value.args
    ) == {"settlement_date", "is_spike"}
