"""End-to-end tests that chain CLI commands as a deployment would."""

import pytest

from streamtable.cli import main
from streamtable.functions.times import HOUR
from streamtable.jobs.user_table import USERS
from streamtable.plans.index import get_all_plans
from streamtable.schemas import MESSAGE_SCHEMA
from streamtable.sources.namespaces import Namespace
from streamtable.streaming.ingest import PROFILES_SPEC
from tests.building import NOON, make_event, make_df, make_message, write_dataset
from tests.comparing import assert_rows, read_dataset, collect_tuples


def test_publish_ingest_query_purge_and_backfill(spark, awkward_dir, tmp_path, capsys):
    home_dir = str(tmp_path / "cli app")
    n_forms = len(read_dataset(awkward_dir, "signup_forms"))
    for _ in range(2):
        main(["publish", home_dir, awkward_dir])
        main(["ingest", home_dir, "--catalog"])
    main(["merge", home_dir, "--catalog"])
    main(
        [
            "sql",
            home_dir,
            "SELECT count(*) AS n FROM live_users",
            "--output",
            f"{tmp_path}/count",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/count"), [(2 * n_forms,)])
    assert spark.table("cli_app.users").count() == 2 * n_forms

    main(["purge", home_dir, "--catalog", "--as-of", "2999-01-01"])
    assert capsys.readouterr().out.count("retired ") == 2
    assert spark.table("cli_app.users").isEmpty()
    main(["backfill", home_dir, "2000-01-01", "2999-01-01"])
    assert (
        Namespace(spark, home_dir).table("users", USERS).read().count() == 2 * n_forms
    )


def test_ingests_and_queries_synthetic_users_in_external_store(
    spark, awkward_dir, namespace, tmp_path
):
    store_args = ["--store", f"{tmp_path}/store"]
    for _ in range(2):
        main(["invent", namespace.path, awkward_dir, "--seed", "4"])
        main(["ingest", namespace.path, *store_args])
    statement = "SELECT count(email) AS n FROM live_users"
    main(
        ["sql", namespace.path, statement, *store_args, "--output", f"{tmp_path}/count"]
    )
    states = [
        attempt["run_state"] for attempt in read_dataset(awkward_dir, "task_runs")
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/count"), [(states.count("success"),)])


def test_profiles_activity_and_snapshot_commands(
    spark, awkward_dir, namespace, tmp_path
):
    main(["profiles", namespace.path, awkward_dir])
    profiles_df = namespace.table("typed_profiles", PROFILES_SPEC).read()
    assert profiles_df.count() == namespace.topic("profiles").read().count() > 0

    write_dataset(tmp_path, "user_events", [make_event("a", 1, "view", NOON)])
    main(["activity", namespace.path, str(tmp_path), "--output", f"{tmp_path}/days"])
    assert_rows(spark.read.parquet(f"{tmp_path}/days"), [(NOON.date(), 1, 1, 1, 0)])

    namespace.topic("signups").restore(
        make_df(spark, MESSAGE_SCHEMA, [make_message(7, {})])
    )
    main(["ingest", namespace.path, "--send-time"])
    main(["snapshot", namespace.path, f"{tmp_path}/backup"])
    main(["recover", f"{tmp_path}/spare", f"{tmp_path}/backup", "2024-02-27"])
    recovered_table = Namespace(spark, f"{tmp_path}/spare").table("users", USERS)
    assert_rows(recovered_table.read().select("msg_offset"), [(7,)])


@pytest.mark.parametrize("is_external", [False, True])
def test_reads_users_by_day_and_by_ingest_time(spark, namespace, tmp_path, is_external):
    common_args = (
        [namespace.path, f"--store={tmp_path}/store"]
        if is_external
        else [namespace.path]
    )
    messages = [make_message(n, {}, NOON + (20 - 10 * n) * HOUR) for n in range(3)]
    namespace.topic("signups").restore(make_df(spark, MESSAGE_SCHEMA, messages))
    main(["ingest", *common_args, "--send-time"])
    main(["day", *common_args, "2024-02-26", "--output", f"{tmp_path}/day"])
    main(
        [
            "find",
            *common_args,
            "2024-02-27T09:00+01:00",
            "--output",
            f"{tmp_path}/found",
        ]
    )
    by_day_df, by_time_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("day", "found")
    )
    assert_rows(by_day_df.select("row_no", "msg_offset"), [(1, 2), (2, 1)])
    assert_rows(by_time_df.select("msg_offset"), [(0,)])


def test_restores_archived_messages_after_retention_expires(
    spark, awkward_dir, tmp_path
):
    home_dir, restore_dir, backup_dir = (
        str(tmp_path / name) for name in ("home", "spare", "backups")
    )
    main(["publish", home_dir, awkward_dir, "--partitions", "5"])
    messages = collect_tuples(Namespace(spark, home_dir).topic("signups").read())
    assert {row[1] for row in messages} == set(range(5))
    main(["archive", home_dir, backup_dir])
    main(["trim", home_dir, "--retention", "0s"])
    assert Namespace(spark, home_dir).topic("signups").read().isEmpty()
    main(["restore", restore_dir, backup_dir])
    assert_rows(Namespace(spark, restore_dir).topic("signups").read(), messages)


def test_plans_are_listed_and_run_by_name(spark, sample_dir, capsys):
    main(["plans"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_plans()
    )
    main(["run", "consumer_lag", sample_dir])
    assert "needs_scaling" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "no_such_plan", sample_dir])


def test_plan_accepts_arguments_and_resumes_from_checkpoint(spark, tmp_path):
    command = [
        "run",
        "dedupe_users_stream",
        str(tmp_path),
        "--set",
        f"home={tmp_path}/home",
    ]
    for offset in range(2):
        message = make_message(offset, {"id": "a"}, NOON + offset * HOUR)
        write_dataset(tmp_path, "user_messages", [message])
        main([*command, "--set", "delay=1h", "--output", f"{tmp_path}/kept_{offset}"])
    assert_rows(spark.read.parquet(f"{tmp_path}/kept_1").select("msg_offset"), [(0,)])
    assert (tmp_path / "home/checkpoints/kept_messages/commits/1").exists()
    for assignment in ("delay=1", "speed=1"):
        with pytest.raises(ValueError):
            main([*command, "--set", assignment])
