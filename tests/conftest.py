import os

import duckdb
import pytest

from gridtally.session import local_session
from gridtally.sources.landed import TABLE_NAMES, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    return local_session("gridtally-tests", cores=8, shuffle_partitions=8)


@pytest.fixture(scope="session")
def folder():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_folder():
    return sf_dir("odd")


def duck_for(folder: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


@pytest.fixture(scope="session")
def duck(folder):
    return duck_for(folder)


@pytest.fixture(scope="session")
def duck_odd(odd_folder):
    return duck_for(odd_folder)
