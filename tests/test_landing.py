"""Resumable certificate landing and the run fingerprint."""

import glob
import gzip
import os
import tempfile

from cadastra.plans.explore import certificate_scope_list
from cadastra.settings import Settings


def test_config_hash_follows_thresholds():
    assert Settings().config_hash() == Settings().config_hash()
    assert Settings(min_surface=10.0).config_hash() != Settings().config_hash()
