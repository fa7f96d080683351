"""End-to-end tests for the CLI."""

import pyarrow.parquet as pq
import pytest

from orderlens import schema
from orderlens.catalog import all_queries
from orderlens.cli import main
from tests.stores import CSV_EXPORT, to_numbered_files
from tests.support import build_arrow_table, collect_rows, write_files


def test_refresh_from_single_files_then_query_store(spark, tmp_path, capsys):
    source = write_files(
        tmp_path / "in", {f"{name}.csv": text for name, text in CSV_EXPORT.items()}
    )
    store, reports, output = (
        str(tmp_path / name) for name in ("store", "reports", "saved")
    )
    assert main(["refresh", "--single-files", source, store, reports], spark) == 0
    assert "Sales_by_region" in capsys.readouterr().out
    options = ["--set", "k=1", "--save", output]
    assert main(["query", "top_states_by_sales", store, *options], spark) == 0
    assert collect_rows(spark.read.parquet(output)) == [(0, "SP", 10.5)]
    assert main(["query", "monthly_sales_by_state", store], spark) == 0
    assert "2024-01-01" in capsys.readouterr().out


@pytest.fixture(scope="module")
def inputs(stores, tmp_path_factory) -> dict[str, str]:
    folder = tmp_path_factory.mktemp("inputs")
    (folder / "feed").mkdir()
    cancellation = (1, "o1", None, "canceled", "2024-01-01 10:30", "2024-01-01 10:31")
    pq.write_table(
        build_arrow_table(schema.UPDATES, [cancellation]), folder / "feed/1.parquet"
    )
    source = write_files(folder / "export", to_numbered_files(CSV_EXPORT))
    return {"source": source, "feed": str(folder / "feed"), "store": stores["small"]}


@pytest.mark.parametrize(
    ("command", "shown", "written"),
    [
        ("headers {source}", "customer_unique_id", ""),
        ("check-drift {source} {store}", "extract_nulls", ""),
        ("append {source} {output} sellers_dataset", "", "sellers_dataset.parquet"),
        ("validate {store} {output}", "unknown_customer", "quarantined_orders.parquet"),
        ("screen {source} {store} {output}", "reason", "accepted_payments.parquet"),
        (
            "build-marts {store} {output} --only order_summary",
            "",
            "order_summary.parquet",
        ),
        ("merge-feed {feed} {store} {output}", "", "orders_dataset.parquet"),
        ("update-sales {feed} {store} {output}", "|80.00", "sales"),
        (
            "stream hourly-outcomes {feed} {output}",
            "2024-01-01 10:00:00",
            "hourly_outcomes",
        ),
    ],
)
def test_commands_print_and_write_results(
    spark, inputs, tmp_path, capsys, command, shown, written
):
    assert (
        main([arg.format(output=tmp_path, **inputs) for arg in command.split()], spark)
        == 0
    )
    assert shown in capsys.readouterr().out
    assert (tmp_path / written).is_dir()


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["reload", "{0}/absent", "{0}/store"], "no extract folder"),
        (["publish", "{0}", "{0}/reports"], "no table named customers_dataset"),
        (["query", "sales_by_state", "{0}", "--set", "k=1"], "no option k"),
        (["stream", "sessions", "{0}", "{0}/out"], "needs --store"),
    ],
)
def test_invalid_arguments_print_error_and_exit_1(
    spark, tmp_path, capsys, arguments, message
):
    assert main([argument.format(tmp_path) for argument in arguments], spark) == 1
    assert message in capsys.readouterr().err


def test_queries_command_lists_all_queries(capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
