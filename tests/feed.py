"""Helpers for feeding a data directory's tables to a stream, one file at a time."""

import os
import shutil

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq

from gustline.plans.terms_sql import ORIGINS
from tests import brute_force


def read_origins(data_dir: str) -> list:
    return [
        row["origin"]
        for row in brute_force.folder(data_dir).rows(f"FROM {ORIGINS} ORDER BY origin")
    ]
