"""The pipeline stages agree with independent SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from brume.plans import pipeline as P
from testdata import data_dir

SCALES = ["sf0.01", "odd"]


def _folder(scale):
    folder = data_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    return folder


def test_features_do_not_depend_on_part_size(spark):
    """Splitting busy stations into many parts gives the same features as one part each."""
    folder = _folder("odd")
    whole = P.feature_reports(spark, folder)
    split = P.feature_reports(spark, folder, part_rows=700)
    assert whole.exceptAll(split).count() == 0
    assert split.exceptAll(whole).count() == 0
