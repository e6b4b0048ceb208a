"""Every named query that SQL can state gives what DuckDB gives, on ordinary and on awkward tables."""

import importlib.util
import pkgutil
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tablescout import plans
from tablescout.plans import ingest_sql, streams
from tests.support import assert_same_table, get_executed_plan, run_sql

DATA_DIR_FIXTURES = ("data_dir", "awkward_dir")
RUN_NAME_CONF_KEY = "spark.tablescout.test.run"


def discover_sql_queries():
    for module in pkgutil.iter_modules(plans.__path__, "tablescout.plans."):
        if importlib.util.find_spec(f"{module.name}_sql"):
            statements = vars(importlib.import_module(f"{module.name}_sql"))
            for name, query in vars(importlib.import_module(module.name)).items():
                if (
                    name.upper() in statements
                    and getattr(query, "__module__", None) == module.name
                ):
                    yield pytest.param(query, statements[name.upper()], id=name)


@pytest.fixture(scope="module")
def runs(request, spark):
    """Runs the selected queries a few at a time, since on small tables each mostly waits.

    Each gives its result and the plans of that and of everything that it wrote or checkpointed on the way.
    """
    frames = defaultdict(list)
    frame_type = type(spark.range(0))

    def recording(action):
        def record(frame, *arguments):
            frames[frame.sparkSession.conf.get(RUN_NAME_CONF_KEY)].append(
                get_executed_plan(frame)
            )
            return action(frame, *arguments)

        return record

    def run(query, folder):
        session = spark.newSession()
        name = f"{query.__name__} on {folder}"
        session.conf.set(RUN_NAME_CONF_KEY, name)
        result = query(session, folder)
        return result.toArrow(), "\n".join([*frames[name], get_executed_plan(result)])

    selected = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(frame_type, "write", property(recording(frame_type.write.fget)))
        patch.setattr(frame_type, "checkpoint", recording(frame_type.checkpoint))
        return {
            (case["query"], case["folder"]): pool.submit(
                run, case["query"], request.getfixturevalue(case["folder"])
            )
            for case in selected
        }


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize(("query", "statement"), list(discover_sql_queries()))
def test_query_matches_its_sql(request, runs, query, statement, folder):
    result, plan = runs[query, folder].result()
    expected = run_sql(request.getfixturevalue(folder), statement)
    assert expected.num_rows > 0
    assert_same_table(result, expected)
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_streamed_ingest_matches_batch_ingest_apart_from_ids(request, spark, folder):
    stored = streams.ingest_payload_stream(
        spark, request.getfixturevalue(folder)
    ).toArrow()
    expected = run_sql(request.getfixturevalue(folder), ingest_sql.INGEST_PAYLOADS)
    assert_same_table(stored.drop_columns("text_id"), expected.drop_columns("text_id"))
    ids = stored.to_pandas().sort_values("item_seq")
    assert sorted(ids.text_id) == list(range(1, len(ids) + 1))
    assert ids.groupby("payload_id").text_id.is_monotonic_increasing.all()
