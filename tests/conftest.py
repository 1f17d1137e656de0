import os
import tempfile

import duckdb
import pytest

from shoplake.session import build_session

TABLES = ["customers", "inventory", "shop_orders", "order_items", "payments",
          "product_returns", "event_feed", "peak_feed", "access_grants"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shoplake-test-")
    session = build_session(master="local[4]", app="shoplake-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch,
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "wh"),
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")


def duck_connection(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_connection(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)
