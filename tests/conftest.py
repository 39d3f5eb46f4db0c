import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from playtally.jobs.warehouse import Warehouse
from playtally.session import build_session

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a DST time zone and Turkish casing rules to catch time zone and locale bugs."""
    scratch_dir = tmp_path_factory.mktemp("scratch")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing JIT compiler or parallel file listing.
            "spark.driver.extraJavaOptions": f"-Duser.language=tr -Dderby.system.home={scratch_dir} {FAST_JIT_OPTIONS}",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(scratch_dir),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample snapshots, one per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def start_cases(request):
    """Yield a helper that runs a test's selected cases concurrently, since one small query leaves most cores idle."""
    pool = ThreadPoolExecutor(6)

    def submit_cases(test_func, run_case) -> dict[tuple, Future]:
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test_func
        ]
        return {
            tuple(case[name] for name in sorted(case)): pool.submit(run_case, **case)
            for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)
