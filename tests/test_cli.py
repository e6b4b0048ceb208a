"""End-to-end tests that chain CLI commands into typical user workflows."""

import shlex
import shutil

import pytest

from tablescout import cli
from tablescout.jobs.ask import ANSWERS
from tablescout.jobs.history import VERSIONS
from tablescout.search.space import cosine
from tablescout.sources.index import VectorIndex
from tablescout.sources.store import SearchStore
from tablescout.sources.table_set import TableSet
from tablescout.streaming.requests import BURSTS


@pytest.fixture
def run(spark, awkward_dir, data_dir, tmp_path):
    def run_command(command_line):
        cli.main(
            [
                arg.format(given=awkward_dir, bank=data_dir, out=tmp_path)
                for arg in shlex.split(command_line)
            ]
        )

    return run_command


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: tablescout {command}" in capsys.readouterr().out


def test_provision_ingest_and_answer_end_to_end(run, capsys):
    run("provision --tables {bank} --namespace demo --location {out}/lake")
    run("snapshot --namespaces demo --label bank --output {out}/crawl")
    run("export-payloads --crawl {out}/crawl --output {out}/export --batch-size 10")
    run("ingest-export --export {out}/export --store {out}/store --embedder hash:1024")
    run(
        "question --text 'kreditlərin plan cədvəli hansıdır?' --store {out}/store --embedder hash:1024 --top-k 1"
    )
    assert "- TABLE: bank.demo.loan_schedule" in capsys.readouterr().out


@pytest.fixture
def store(run):
    input_args = (
        "--texts {given}/object_texts.parquet --vectors {given}/text_vectors.parquet"
    )
    run("create-store --store {out}/store --dims 64 " + input_args)


@pytest.mark.usefixtures("store")
def test_training_saves_models_for_downstream_commands(spark, run, tmp_path):
    run("train-embedder --store {out}/store --model emb-v2 --output {out}/embedder")
    run("train-types --store {out}/store --output {out}/types")
    run(
        "train-reranker --questions {given}/saved_questions.parquet --store {out}/store --output {out}/reranker"
    )
    run(
        "train-topics --requests {given}/ask_requests.parquet --dims 64 --output {out}/topics"
    )
    run("reduce-vectors --store {out}/store --reduced-dims 4 --output {out}/reduced")
    for model_dir in ("types", "reranker", "topics", "reduced/projection"):
        assert list((tmp_path / model_dir).rglob("*.parquet"))
    run(
        "reembed --store {out}/store --output {out}/new --embedder learned:{out}/embedder"
    )
    vectors_df = SearchStore(spark, str(tmp_path / "new" / "store")).contents().vectors
    assert [tuple(row) for row in vectors_df.groupBy("model").count().collect()] == [
        ("emb-v2-local", 13)
    ]


@pytest.mark.usefixtures("store")
def test_store_maintenance_workflow(spark, run, tmp_path):
    run("merge-vectors --results {given}/staged_vectors.parquet --store {out}/store")
    run("backfill --store {out}/store --model emb-v2")
    run("dedupe --store {out}/store")
    run("delete-dropped --crawl {given}/describe_rows.parquet --store {out}/store")
    run("compact --store {out}/store")
    run("build-index --store {out}/store --index {out}/index --lists 3")
    run("compact-index --index {out}/index")
    run(
        "search-index --questions {given}/saved_questions.parquet --index {out}/index --dims 64 --output {out}/hits"
    )
    run(
        "ask --requests {given}/ask_requests.parquet --store {out}/store --output {out}/answers"
    )
    assert SearchStore(spark, str(tmp_path / "store")).contents().texts.count() == 12
    assert (
        VectorIndex(spark, str(tmp_path / "index"), cosine(64)).describe().count() == 3
    )
    zero_distance_hits_df = spark.read.parquet(str(tmp_path / "hits")).filter(
        "question_id = 2 AND distance = 0"
    )
    assert [hit.text_id for hit in zero_distance_hits_df.collect()] == [33]
    assert TableSet(spark, str(tmp_path / "answers")).read(ANSWERS).count() == 8


def test_replay_logs_builds_searchable_store(spark, run, tmp_path):
    run(
        "replay-logs --payloads {given}/ingest_requests.parquet --requests {given}/ask_requests.parquet --output {out}"
    )
    run(
        "search --questions {given}/saved_questions.parquet --store {out}/store --output {out}/found"
    )
    assert not spark.read.parquet(str(tmp_path / "found" / "hits")).isEmpty()


def test_request_streaming_and_crawl_history_workflow(
    spark, run, awkward_dir, tmp_path
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward_dir}/ingest_requests.parquet", tmp_path / "inbox")
    run(
        "follow-requests --inbox {out}/inbox --progress {out}/progress --output {out}/watch"
    )
    run("merge-history --crawl {given}/describe_rows.parquet --output {out}/history")
    run(
        "query --name catalog_reports.column_history --tables {given} --output {out}/result"
    )
    assert TableSet(spark, str(tmp_path / "watch" / "bursts")).read(BURSTS).count() == 2
    versions_df = TableSet(spark, str(tmp_path / "history")).read(VERSIONS)
    assert versions_df.count() == spark.read.parquet(str(tmp_path / "result")).count()
