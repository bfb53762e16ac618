"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from reliefmap import jobs
from reliefmap.operators import locate
from reliefmap.reference_sql import QUERIES
from tests.compare import diff
from tests.conftest import data_dir

JOB_NAMES = {"scan_rasters": "scan_rasters_job"}


def job(name):
    return getattr(jobs, JOB_NAMES.get(name, name))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, sf):
    tables = data_dir(sf)
    assert diff(job(name)(spark, tables), tables, QUERIES[name]) is None


def test_validate_fails_on_the_largest_tables(spark):
    with pytest.raises(locate.UnlocatableRasterError, match="N7E012"):
        jobs.validate_raster_names(spark, data_dir("sf0.1")).collect()
