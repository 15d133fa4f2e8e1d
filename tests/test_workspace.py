"""Scratch tables are retained while in use and cleaned up afterwards."""

import pytest

from airloom.session import run_concurrently
from airloom.workspace import iterate, materialize, materialize_result, scratch_scope
from tests.support import rows


@pytest.fixture
def stored_tables(tmp_path, monkeypatch):
    """Return a function that counts the test's scratch tables currently on disk."""
    monkeypatch.setattr(
        "airloom.workspace.shared_root", lambda spark: str(tmp_path / "shared")
    )
    return lambda: len(list((tmp_path / "shared").glob("scratch-*/**/_SUCCESS")))


def test_scope_deletes_only_tables_created_by_it_and_its_threads(spark, stored_tables):
    preexisting_df = materialize(spark.range(1))
    with scratch_scope(spark):
        outer_df, _ = run_concurrently(spark, [lambda: materialize(spark.range(2))] * 2)
        with scratch_scope(spark):
            materialize(outer_df)
            assert stored_tables() == 4
        assert materialize(outer_df).count() == 2 and stored_tables() == 4
    assert stored_tables() == 1 and preexisting_df.count() == 1


def test_scope_cleans_up_on_exception(spark, stored_tables):
    with pytest.raises(LookupError), scratch_scope(spark):
        materialize(spark.range(1))
        raise LookupError
    assert stored_tables() == 0 and materialize(spark.range(3)).count() == 3


def test_materialize_result_deletes_intermediate_tables(spark, stored_tables):
    result_df = materialize_result(
        spark, lambda: materialize(materialize(spark.range(4)).filter("id > 1"))
    )
    assert rows(result_df) == [(2,), (3,)] and stored_tables() == 1


def test_iterate_retains_only_initial_and_final_state(spark, stored_tables):
    initial_df = materialize(spark.range(1))
    final_df = iterate(
        initial_df,
        lambda state: state.selectExpr("id + 1 AS id"),
        lambda state: state.first().id == 4,
    )
    assert (rows(initial_df), rows(final_df), stored_tables()) == ([(0,)], [(4,)], 2)
