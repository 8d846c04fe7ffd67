"""Find similar regions in four-channel imagery."""

import argparse
import inspect
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tilekin.functions.brightness import GRID_SIDE
from tilekin.functions.hashing import BANDS, BUCKETS, SIGNATURE_KINDS
from tilekin.jobs import JOBS
from tilekin.operators import nearest_index, tolerant_index, vector_store
from tilekin.operators.basis import DEFAULT_COMPONENTS
from tilekin.operators.ranking import DEFAULT_NEIGHBOURS
from tilekin.plans.search import SearchSettings, search_folder
from tilekin.session import build_session
from tilekin.sources.outputs import Snapshot, read_latest_commit, publish


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _run_search(arguments: argparse.Namespace) -> None:
    settings = SearchSettings(
        bands=arguments.bands,
        buckets=None if arguments.equal_bands else arguments.buckets,
        components=arguments.components,
        batches=arguments.batches,
        top_k=arguments.top_k,
        grid_side=arguments.grid_side,
        signature=arguments.signature,
        per_scene=arguments.per_scene,
        multi_probe=arguments.multi_probe,
    )
    spark = build_session("tilekin search", arguments.input)
    results = search_folder(
        spark,
        arguments.input,
        arguments.output,
        _load_probes(spark, arguments),
        settings,
        direct=arguments.direct,
        tile_size=arguments.tile_size,
        feature_store=arguments.feature_store,
        strict=arguments.strict,
        file_format=arguments.format,
    )
    results["ranked"].orderBy("rank", "probe_id").show(truncate=False)
    print(
        f"wrote {', '.join(results)} to {arguments.output}; skipped {results['skipped'].count()} files"
    )


def _look_up(arguments: argparse.Namespace) -> None:
    spark = build_session("tilekin lookup")
    index = _open_index(spark, arguments.index)
    is_tolerant = "sampling" in index.facts
    if arguments.among if is_tolerant else arguments.turned:
        raise SystemExit("--turned needs a tolerant index, and --among a nearest index")
    probes_df = vector_store.lookup_tile_vectors(index, _load_probes(spark, arguments))
    if is_tolerant:
        search = (
            tolerant_index.look_alikes_turned
            if arguments.turned
            else tolerant_index.look_alikes
        )
        matches_df = search(index, probes_df, arguments.tolerance)
        sort_column = "differing"
    elif arguments.among:
        allowed_df = spark.read.text(arguments.among).toDF("tile_id")
        matches_df = nearest_index.find_nearest_tiles_filtered(
            index, probes_df, allowed_df, arguments.top_k
        )
        sort_column = "rank"
    else:
        matches_df = nearest_index.find_nearest_tiles(index, probes_df, arguments.top_k)
        sort_column = "rank"
    published_df = publish(matches_df, f"{arguments.output}/found")
    published_df.orderBy(sort_column, "probe_id").show(truncate=False)
    print(
        f"wrote {published_df.count()} rows for {probes_df.count()} indexed probes to {arguments.output}/found"
    )


def _compact_index(arguments: argparse.Namespace) -> None:
    index = _open_index(
        build_session("tilekin compact", arguments.index), arguments.index
    )
    compacted = (
        tolerant_index if "sampling" in index.facts else nearest_index
    ).compact_index(index)
    print(
        f"rewrote {len(vector_store.segments(index))} segments as version {compacted.version}"
    )


def _open_index(spark: SparkSession, index_dir: str) -> Snapshot:
    index = read_latest_commit(spark, index_dir)
    if index is None or "vectors" not in index.schemas:
        raise SystemExit(f"{index_dir} holds no tolerant or nearest index")
    return index


def _load_probes(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.probe_file:
        return spark.read.text(arguments.probe_file).toDF("tile_id")
    return spark.createDataFrame(pa.table({"tile_id": arguments.probe}))


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = (
        {"output": arguments.output}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(
        build_session(f"tilekin {arguments.job}", arguments.data),
        arguments.data,
        **options,
    )
    published_df = publish(result_df, f"{arguments.output}/result")
    print(f"wrote {published_df.count()} rows to {arguments.output}/result")


def _describe_jobs(arguments: argparse.Namespace) -> None:
    if arguments.job:
        print(inspect.getdoc(JOBS[arguments.job]))
        return
    for name, job in JOBS.items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _positive_int(text: str) -> int:
    if not text.isdecimal() or not int(text):
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _add_probe_options(parser: argparse.ArgumentParser) -> None:
    probe_group = parser.add_mutually_exclusive_group(required=True)
    probe_group.add_argument(
        "--probe", action="append", help="a tile, such as scene.zip-18; repeatable"
    )
    probe_group.add_argument("--probe-file", help="a text file with one tile per line")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tilekin", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    search_parser = subparsers.add_parser(
        "search", help="rank look-alikes in a folder of zipped scenes"
    )
    search_parser.set_defaults(command=_run_search)
    _add_probe_options(search_parser)
    add_arg = search_parser.add_argument
    add_arg("input", help="the folder of zip files")
    add_arg("output", help="the folder for the result tables")
    add_arg(
        "--bands",
        type=_positive_int,
        default=BANDS,
        help="bands per signature (%(default)s)",
    )
    add_arg(
        "--buckets",
        type=_positive_int,
        default=BUCKETS,
        help="buckets per band (%(default)s)",
    )
    add_arg(
        "--equal-bands",
        action="store_true",
        help="match equal bands only, without buckets",
    )
    add_arg(
        "--multi-probe",
        action="store_true",
        help="also match bands that differ in one bit",
    )
    add_arg(
        "--components",
        type=_positive_int,
        default=DEFAULT_COMPONENTS,
        help="dimensions (%(default)s)",
    )
    add_arg(
        "--batches",
        type=_positive_int,
        help="fit this many separate bases instead of one",
    )
    add_arg(
        "--per-scene",
        action="store_true",
        help="fit a basis for each scene instead of one",
    )
    add_arg(
        "--signature",
        choices=SIGNATURE_KINDS,
        default="chunks",
        help="its kind (%(default)s)",
    )
    add_arg(
        "--grid-side",
        type=_positive_int,
        default=GRID_SIDE,
        help="means per tile side (%(default)s)",
    )
    add_arg(
        "--top-k", type=_positive_int, help="rank only this many candidates per probe"
    )
    add_arg(
        "--tile-size",
        type=_positive_int,
        help="a multiple of the grid side, instead of a 5 x 5 grid",
    )
    add_arg(
        "--feature-store",
        help="keep features in this folder, and decode only new files next time",
    )
    add_arg(
        "--direct",
        action="store_true",
        help="read files with PyArrow, which is faster where it works",
    )
    add_arg(
        "--strict",
        action="store_true",
        help="fail on an unusable file instead of skipping it",
    )
    add_arg(
        "--format",
        choices=("parquet", "json", "orc"),
        default="parquet",
        help="of the results",
    )

    lookup_parser = subparsers.add_parser(
        "lookup", help="ask a stored index about some of its tiles"
    )
    lookup_parser.set_defaults(command=_look_up)
    _add_probe_options(lookup_parser)
    add_arg = lookup_parser.add_argument
    add_arg(
        "index", help="a tolerant_index or nearest_index folder that a job has stored"
    )
    add_arg("output", help="the folder for the table of findings")
    add_arg(
        "--tolerance",
        type=_positive_int,
        default=tolerant_index.TOLERANCE,
        help="differences (%(default)s)",
    )
    add_arg(
        "--top-k",
        type=_positive_int,
        default=DEFAULT_NEIGHBOURS,
        help="nearest tiles per probe (%(default)s)",
    )
    add_arg(
        "--turned",
        action="store_true",
        help="also find tiles that lie turned or mirrored",
    )
    add_arg(
        "--among",
        help="a text file of the tiles that may be given as nearest, one on each line",
    )

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite an index that has been updated as one segment"
    )
    compact_parser.set_defaults(command=_compact_index)
    compact_parser.add_argument(
        "index", help="a tolerant_index or nearest_index folder that a job has stored"
    )

    run_parser = subparsers.add_parser(
        "run", help="run a job on a data folder of Parquet tables"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those that `jobs` lists"
    )
    run_parser.add_argument("data", help="the data folder")
    run_parser.add_argument(
        "output", help="the folder for the job's tables and its result"
    )

    jobs_parser = subparsers.add_parser("jobs", help="list the jobs, or describe one")
    jobs_parser.set_defaults(command=_describe_jobs)
    jobs_parser.add_argument("job", nargs="?", choices=JOBS, metavar="job")
    return parser
