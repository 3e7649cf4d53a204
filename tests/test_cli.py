import shutil
from pathlib import Path

from rowtide.cli import build_parser, jobs, main
from tests.support import to_multiset


def test_every_job_has_docstring_and_parses_with_default_args():
    parser = build_parser()
    for name, job in jobs().items():
        assert job.__doc__ and parser.parse_args([name, "folder"]).job == name
    assert "as_of_snapshot" in parser.format_help()


def test_job_reads_table_saved_to_data_dir_by_previous_job(
    spark, odd_data_dir, tmp_path
):
    data_path = str(shutil.copytree(odd_data_dir, tmp_path / "data"))
    assert (
        main(
            [
                "drop_column_with_history",
                data_path,
                "--column",
                "c_phone",
                "--output",
                f"{data_path}/customers",
            ],
            spark,
        )
        == 0
    )
    assert (
        main(
            [
                "rename_column_with_history",
                data_path,
                "--output",
                f"{data_path}/customers",
                "--result",
                f"{tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    columns = spark.read.parquet(f"{tmp_path}/out").columns
    assert "c_company_name" in columns and "c_phone" not in columns


def test_validation_error_is_logged_and_returns_nonzero_exit_code(
    spark, odd_data_dir, caplog
):
    assert (
        main(
            [
                "narrow_column_with_history",
                odd_data_dir,
                "--max-length",
                "5",
                "--no-force",
            ],
            spark,
        )
        == 1
    )
    assert "values do not fit" in caplog.text


def test_readme_example_produces_documented_output(spark, tmp_path):
    example = (
        (Path(__file__).parent.parent / "README.md")
        .read_text()
        .split("```python")[1]
        .split("```")[0]
    )
    namespace = {"spark": spark, "path": str(tmp_path)}
    exec(example, namespace)
    assert (to_multiset(namespace["january"]), to_multiset(namespace["today"])) == (
        to_multiset([(1, 100), (2, -5)]),
        to_multiset([(2, 0)]),
    )
