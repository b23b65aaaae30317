import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest

from ledgerline.session import build_session


def data_dir(scale: str) -> str:
    """A folder of test tables: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="ledgerline-test-")
    s = build_session("local[4]", **{"spark.sql.shuffle.partitions": "8",
                                     "spark.checkpoint.dir": ckpt})
    yield s
    s.stop()


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="ledgerline-case-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.startswith("raw_") and f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(folder, f)}'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def _order_key(r: tuple) -> tuple:
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    """Multiset equality of two row lists."""
    return sorted(a, key=_order_key) == sorted(b, key=_order_key)
