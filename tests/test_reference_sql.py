"""Every job with a reference statement matches it on the smallest drop and on
the drop with NULLs, repeated rows and repeated keys."""

import os

import pytest

from ledgerlens.jobs import JOBS, REFERENCE_SQL
from oracle import compare, duck_connection

from conftest import data_dir

STREAMING = {name for name in REFERENCE_SQL if name.startswith("stream_")}
BATCH = sorted(set(REFERENCE_SQL) - STREAMING)


@pytest.fixture(scope="module")
def small():
    root = data_dir("sf0.001")
    return root, duck_connection(root)


@pytest.fixture(scope="module")
def odd():
    root = data_dir("odd")
    if not os.path.isdir(root):
        pytest.skip("no odd drop")
    return root, duck_connection(root)


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_small(spark, small, name):
    root, con = small
    assert compare(JOBS[name](spark, root), REFERENCE_SQL[name], root, con) == []


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_odd(spark, odd, name):
    root, con = odd
    assert compare(JOBS[name](spark, root), REFERENCE_SQL[name], root, con) == []


@pytest.mark.parametrize("name", sorted(STREAMING))
def test_streaming_matches_reference_odd(spark, odd, name):
    root, con = odd
    assert compare(JOBS[name](spark, root), REFERENCE_SQL[name], root, con) == []
