"""Tests that training sets and demand history are unaffected by how updates are batched or interrupted."""

from __future__ import annotations

import json

import pytest
from sensorloom.plans.drives.retraining import refresh_drive_training_set
from sensorloom.plans.motion.live import land_motion_readings
from sensorloom.plans.motion.retraining import refresh_motion_training_set
from sensorloom.sources.intake import IngestionTable
from tests.building import write_files


def stop_before_archiving(job):
    def raise_interrupted(_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IngestionTable, "archive_taken", raise_interrupted)
        job()


def test_rejects_drive_history_with_missing_feature_columns(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"reports.csv": "date,serial_number,model,failure,capacity_bytes\n"}
    )
    with pytest.raises(ValueError, match="smart_199_raw"):
        refresh_drive_training_set(spark, input_dir, f"{tmp_path}/landing")
