"""Command-line interface for processing lab files and feeds, and for running any job by name."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyarrow.fs import FileType
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from boretrace.catalog import JOBS
from boretrace.plans.archive import UnreadableInputError, ingest
from boretrace.plans.charts import (
    LAYOUTS_BY_KIND,
    write_comparison_tables,
    write_diagram_tables,
)
from boretrace.plans.reports import REPORT_LABELS, write_folder_reports
from boretrace.plans.tool_logs import extract_messages
from boretrace.sources.run_files import LAYOUTS, load_folders
from boretrace.sources.storage import (
    escape_glob,
    get_file_type,
    new_shared_dir,
    qualify_path,
)
from boretrace.streaming.growing_files import ingest_run_folders
from boretrace.streaming.late_data import AVAILABLE_NOW

MAX_DISPLAY_ROWS = 20


class UsageError(Exception):
    """Raised when a command receives invalid arguments or input."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command is None:
        for name, job in JOBS.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    if arguments.paths == []:
        print("No folder or file was given.", file=sys.stderr)
        return 1
    if arguments.state and not arguments.output:
        print(
            "--state needs --output, since a restart goes on in both.", file=sys.stderr
        )
        return 1

    # The master and resource settings come from spark-submit.
    builder = SparkSession.builder.appName("boretrace").config(
        "spark.ui.enabled", "false"
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    try:
        paths = arguments.paths or []
        if missing := [
            path for path in paths if get_file_type(spark, path) == FileType.NotFound
        ]:
            raise UsageError(f"Not found: {', '.join(missing)}")
        output_dir = arguments.output or new_shared_dir(spark, "results")
        print(f"Results go to {output_dir}")
        arguments.command(spark, arguments, output_dir)
    except (UsageError, UnreadableInputError) as error:
        print(error, file=sys.stderr)
        return 1
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        existing_path = error.getMessageParameters()["outputPath"]
        print(
            f"{existing_path} exists already. Choose another output folder.",
            file=sys.stderr,
        )
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="boretrace", description=__doc__)
    parser.set_defaults(command=None, paths=None, state=None, continuous=False)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_file_command(
        name: str, handler: Callable, summary: str, **defaults: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler, **defaults)
        subparser.add_argument(
            "paths", nargs="*", help="files, or folders that hold them"
        )
        subparser.add_argument("--output", help="folder for the results")
        return subparser

    def add_job_command(name: str, summary: str, **defaults: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=_run_job, **defaults)
        subparser.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument("--output", help="folder for the results")
        subparser.add_argument("--state", help="streams: folder for the restart state")
        subparser.add_argument(
            "--every", help='streams: keep running at this pace, as "10 seconds"'
        )
        subparser.add_argument(
            "--lateness-days",
            type=float,
            help="streams: retire launches after so long a silence",
        )
        return subparser

    for name, summary, job in (
        ("acquire-constant", "Log sessions at constant feed.", "acquire_constant_feed"),
        (
            "acquire-regulated",
            "Log force-regulated sessions.",
            "acquire_regulated_force",
        ),
    ):
        acquire = add_job_command(name, summary, job=job)
        acquire.add_argument(
            "-c", "--continuous", action="store_true", help="print every force"
        )
    report = add_file_command(
        "report", _run_report, "Average the run files of each folder."
    )
    report.add_argument(
        "--by-name", action="store_true", help="take columns by their headers"
    )
    add_file_command(
        "regulation-diagram", _run_diagram, "Chart regulated runs.", kind="regulation"
    )
    add_file_command(
        "constant-feed-diagram",
        _run_diagram,
        "Chart runs on one scale.",
        kind="constant",
    )
    for quantity, channel in (("force", "force_n"), ("temperature", "temp1_c")):
        summary = f"Overlay the {quantity} of three run files."
        compare = add_file_command(
            f"compare-{quantity}", _run_compare, summary, channel=channel
        )
        compare.add_argument(
            "--cut", action="store_true", help="end the curves at breakthrough"
        )
    load = add_file_command(
        "ingest", _run_ingest, "Load run files into a table of samples."
    )
    load.add_argument(
        "--strict", action="store_true", help="fail on any bad line or file"
    )
    follow = add_file_command(
        "follow", _run_follow, "Load the run files below a folder while they grow."
    )
    follow.add_argument("--state", help="folder for the restart state")
    follow.add_argument("--every", help='keep running at this pace, as "10 seconds"')
    follow.add_argument(
        "--folder", action="append", help="only this subfolder; may be repeated"
    )
    follow.add_argument(
        "--layout", action="append", choices=list(LAYOUTS), help="only this layout"
    )
    add_file_command(
        "tool-log", _run_tool_log, "List the messages of XML conversion logs."
    )
    run = add_job_command("run", "Run any job on the input tables.")
    run.add_argument("job", choices=list(JOBS), metavar="job")
    subparsers.add_parser("list", help="List the jobs that can be run.")
    return parser


def _run_report(spark: SparkSession, arguments: Namespace, output_dir: str) -> None:
    files, lines = load_folders(spark, arguments.paths)
    input_paths = [qualify_path(spark, path) for path in arguments.paths]
    folders = [
        path for path in input_paths if get_file_type(spark, path) == FileType.Directory
    ]
    report = write_folder_reports(
        files, lines, output_dir, not arguments.by_name, folders
    )
    for row in report.orderBy("folder").take(len(arguments.paths)):
        print(f"[{row.folder}]")
        for name, label in REPORT_LABELS.items():
            print(f"{label}: {row[name]}")


def _run_diagram(spark: SparkSession, arguments: Namespace, output_dir: str) -> None:
    files, lines = load_folders(
        spark, arguments.paths, layouts=LAYOUTS_BY_KIND[arguments.kind]
    )
    write_diagram_tables(files, lines, arguments.kind, output_dir)
    spark.read.parquet(f"{output_dir}/axes").show(MAX_DISPLAY_ROWS, truncate=False)
    spark.read.parquet(f"{output_dir}/skipped_files").show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _run_compare(spark: SparkSession, arguments: Namespace, output_dir: str) -> None:
    files, lines = load_folders(spark, arguments.paths)
    rows = [
        (1, slot, qualify_path(spark, path))
        for slot, path in enumerate(arguments.paths, 1)
    ]
    selected_runs = spark.createDataFrame(
        rows, "comparison_id long, slot int, run_id string"
    )
    write_comparison_tables(
        selected_runs, files, lines, arguments.channel, output_dir, arguments.cut
    )
    rejection = spark.read.parquet(f"{output_dir}/refused_comparisons").first()
    if rejection and rejection.bad_slot:
        raise UsageError(
            f"Not a readable run file: {arguments.paths[rejection.bad_slot - 1]}"
        )
    if rejection:
        raise UsageError("A comparison takes exactly three files.")


def _run_ingest(spark: SparkSession, arguments: Namespace, output_dir: str) -> None:
    files, lines = load_folders(spark, arguments.paths)
    samples = ingest(files, lines, output_dir, arguments.strict)
    print(f"Loaded {samples.count()} samples.")


def _run_follow(spark: SparkSession, arguments: Namespace, output_dir: str) -> None:
    if [get_file_type(spark, path) for path in arguments.paths] != [FileType.Directory]:
        raise UsageError("Give the one folder below which the run files lie.")
    lines = ingest_run_folders(
        spark,
        arguments.paths[0],
        output_dir,
        arguments.state or f"{output_dir}/state",
        {"processingTime": arguments.every} if arguments.every else AVAILABLE_NOW,
        folders=arguments.folder,
        layouts=arguments.layout,
    )
    lines.groupBy("status").count().orderBy("status").show()


def _run_tool_log(spark: SparkSession, arguments: Namespace, output_dir: str) -> None:
    paths = [escape_glob(path) for path in arguments.paths]
    logs = spark.read.text(paths, wholetext=True, pathGlobFilter="*.xml").select(
        F.col("_metadata.file_path").alias("log_id"), F.col("value").alias("body")
    )
    extract_messages(logs, output_dir).show(MAX_DISPLAY_ROWS, truncate=False)


def _run_job(spark: SparkSession, arguments: Namespace, output_dir: str) -> None:
    job = JOBS[arguments.job]
    options = {
        "output_dir": output_dir,
        "state_dir": arguments.state,
        "terminal": sys.stdout,
    }
    if arguments.lateness_days is not None:
        options["lateness"] = timedelta(days=arguments.lateness_days)
    if arguments.continuous:
        options["continuous"] = True
    if arguments.every:
        options["trigger"] = {"processingTime": arguments.every}
    supported_options = inspect.signature(job).parameters.keys() & options.keys()
    result = job(
        spark, arguments.input, **{name: options[name] for name in supported_options}
    )
    result_dir = f"{output_dir}/result-{datetime.now(UTC):%Y%m%d-%H%M%S}"
    result.write.parquet(result_dir)
    spark.read.parquet(result_dir).show(MAX_DISPLAY_ROWS, truncate=False)
