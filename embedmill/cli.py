"""Command-line interface. Each command reads its inputs with explicit schemas and runs one job."""

import argparse
import logging
import pkgutil
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from embedmill.jobs import bundles as bundle_jobs
from embedmill.jobs import corpus as corpus_jobs
from embedmill.jobs import embed as embed_jobs
from embedmill.jobs.datasets import (
    RejectedVectors,
    load_text_model,
    publish_text_model,
    validate_dataset,
)
from embedmill.jobs.end_to_end import run_all_stages
from embedmill.jobs.ground_truth import build_ground_truth, export_npy
from embedmill.jobs.history import DatasetHistory
from embedmill.jobs.neighbors import find_neighbors
from embedmill.jobs.publish import (
    PROBLEMS_DIR,
    IncompleteDataset,
    build_variants,
    sort_by_position,
    publish_datasets,
)
from embedmill.jobs.release_truth import ReleaseGroundTruth
from embedmill.jobs.releases import Releases, list_releases
from embedmill.jobs.repair import INVALID_SHARDS_DIR, repair_and_publish
from embedmill.jobs.shards import EXPORT_CHUNK_SIZE, rechunk_shards
from embedmill.learning.text_model import N_FEATURES
from embedmill.models import DigestModel, HostedModel, RetryPolicy
from embedmill.models.interface import DEFAULT_DIM, CALL_TIMEOUT_SECONDS
from embedmill.operators.chunks import DEFAULT_CHUNK_SIZE, filter_row_range
from embedmill.operators.corpus import DEFAULT_SPLIT
from embedmill.operators.embedding import Embedder
from embedmill.operators.ledger import SAMPLE_SIZE
from embedmill.operators.shards import audit_shards
from embedmill.operators.split import DEFAULT_SEED
from embedmill.operators.vectors import infer_dimension
from embedmill.plans import get_all_queries
from embedmill.search.exact import DEFAULT_K
from embedmill.search.metrics import METRICS
from embedmill.search.upkeep import DEFAULT_RESERVE
from embedmill.session import build_session
from embedmill.sources.bundles import PART_SCHEMAS, Bundle
from embedmill.sources.corpus_csv import list_csv_files, read_corpus_files
from embedmill.sources.reports import list_report_files
from embedmill.sources.shards import ShardFolder
from embedmill.sources.snapshots import read_snapshot, read_vectors
from embedmill.sources.tables import SCHEMAS
from embedmill.sources.versions import read_table, require_version, write_table

# Errors the user can fix, reported with a message instead of a traceback.
HANDLED_ERRORS = (
    ValueError,
    OSError,
    AnalysisException,
    IncompleteDataset,
    RejectedVectors,
)

Arguments = argparse.Namespace


def prepare(spark: SparkSession, args: Arguments) -> None:
    """Convert a snapshot to a corpus with row positions, written as a table and as CSV."""
    snapshot = read_snapshot(spark, args.source, args.source_format, args.split)
    corpus = corpus_jobs.prepare_corpus(snapshot, args.output, args.split, args.limit)
    print(f"{corpus.count()} rows in {args.output}/table and {args.output}/csv")


def ingest_csv(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of CSV files with strict validation, and list the rejected files."""
    accepted, rejected = corpus_jobs.ingest_csv(
        read_corpus_files(spark, args.source), args.output
    )
    print(f"{accepted.count()} rows in {args.output}/table")
    print(f"{rejected.count()} files listed in {args.output}/rejected")


def scan_csv(spark: SparkSession, args: Arguments) -> None:
    """Load one CSV file of any size, or its consecutive parts, and list the malformed records."""
    csv_files = list_csv_files(spark, args.source)
    table, malformed = corpus_jobs.scan_csv(csv_files, args.output, strict=args.strict)
    print(f"{table.count()} rows in {args.output}/table")
    print(f"{malformed.count()} of them listed in {args.output}/faults")


def embed(spark: SparkSession, args: Arguments) -> None:
    """Embed a corpus into shards, resuming any earlier run, and write a run report."""
    corpus = _corpus(spark, args)
    embedder = _build_embedder(spark, args)
    rows = filter_row_range(corpus, args.skiprows, args.nrows, args.chunk_size)
    job_args = (args.output, embedder)
    options = {"shard_prefix": args.shard_prefix}
    if args.retry_failed:
        reports = list_report_files(
            spark, args.reports or f"{args.output}/{embed_jobs.REPORTS}"
        )
        run = embed_jobs.retry_failed_chunks(
            rows, reports, *job_args, args.dim, **options
        )
    else:
        run = embed_jobs.embed_corpus(rows, *job_args, [args.dim], **options)
    _show_run(run)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish a corpus with its stored vectors, for each dimension that is complete."""
    corpus = filter_row_range(_corpus(spark, args), nrows=args.nrows)
    shards = _shards(spark, args)
    result = publish_datasets(
        corpus, shards, args.output, args.model, args.only, args.chunk_size
    )
    result.summary.show(truncate=False)
    if result.summary.isEmpty():
        raise IncompleteDataset(f"there are no shards in {args.shards}")
    if not result.problems.isEmpty():
        raise IncompleteDataset(
            f"missing, unsound and stale shards: see {args.output}/{PROBLEMS_DIR}"
        )


def repair(spark: SparkSession, args: Arguments) -> None:
    """Publish from corrupt or overlapping shards, embedding only rows without a trusted vector."""
    job_args = (
        _corpus(spark, args),
        _shards(spark, args),
        args.output,
        _build_embedder(spark, args),
    )
    repaired = repair_and_publish(*job_args, args.dims)
    print(
        f"{repaired.unsound.count()} shards listed in {args.output}/{INVALID_SHARDS_DIR}"
    )
    for dim, dataset in repaired.datasets.items():
        counts = sorted(
            dataset.fillna("published before").groupBy("origin").count().collect()
        )
        print(f"dimension {dim}: " + ", ".join(f"{n} {origin}" for origin, n in counts))


def variants(spark: SparkSession, args: Arguments) -> None:
    """Embed and publish a corpus at several dimensions, skipping those already complete."""
    datasets = build_variants(
        _corpus(spark, args), args.output, _build_embedder(spark, args), args.dims
    )
    for dim, dataset in datasets.items():
        print(f"{dataset.count()} rows of dimension {dim}")


def ground_truth(spark: SparkSession, args: Arguments) -> None:
    """Split a dataset and store the exact neighbours of its test rows."""
    extra_columns = {args.order_column} - {None, args.id_column}
    vectors = read_vectors(spark, args.dataset, args.id_column, list(extra_columns))
    bundle = build_ground_truth(
        vectors,
        args.output,
        args.length or infer_dimension(vectors),
        id_column=args.id_column,
        max_vectors=args.max_vectors,
        order_column=args.order_column,
        metric=METRICS[args.metric],
        n_stages=args.stages,
        **_get_search_settings(args),
    )
    _show_bundle(bundle)
    if args.npy:
        print(f"{export_npy(bundle, args.npy).count()} NPY files in {args.npy}")


def neighbors(spark: SparkSession, args: Arguments) -> None:
    """Store the exact neighbours of a separate query set in a dataset, resuming any earlier run."""
    queries = read_table(spark, args.queries)
    results = find_neighbors(
        queries,
        read_table(spark, args.dataset),
        args.output,
        args.length or infer_dimension(queries),
        k=DEFAULT_K if args.k is None else args.k,
        id_column=args.row_id,
        metric=METRICS[args.metric],
        n_stages=args.stages,
    )
    row_counts = ", ".join(
        f"{rows.count()} {name}" for name, rows in results._asdict().items()
    )
    print(f"{row_counts} rows in {require_version(spark, args.output)}")


def run_all(spark: SparkSession, args: Arguments) -> None:
    """Run all four stages, or resume them where they stopped."""
    snapshot = read_snapshot(spark, args.source, args.source_format, args.split)
    settings = {"split": args.split, "limit": args.limit, **_get_search_settings(args)}
    _, bundle = run_all_stages(
        snapshot, args.output, _build_embedder(spark, args), args.dim, **settings
    )
    _show_bundle(bundle)


def refresh(spark: SparkSession, args: Arguments) -> None:
    """Re-embed the chunks whose text has changed since their shards were written."""
    corpus = _corpus(spark, args)
    job_args = (args.output, _build_embedder(spark, args), args.dims)
    if args.pending_edits is None:
        run = embed_jobs.refresh_from_ledger(corpus, *job_args, revision=args.revision)
    else:
        edits = read_table(spark, args.pending_edits, SCHEMAS["corpus_edits"])
        next_position = corpus_jobs.get_next_position(corpus, args.corpus)
        run = embed_jobs.refresh_stale_chunks(
            corpus, edits, *job_args, revision=args.revision, first_free=next_position
        )
    _show_run(run)


def merge_edits(spark: SparkSession, args: Arguments) -> None:
    """Apply edits to a corpus, preserving existing row positions."""
    edits = read_table(spark, args.edits, SCHEMAS["corpus_edits"])
    merged = corpus_jobs.apply_edits(_corpus(spark, args), edits, args.output)
    merged.groupBy("change").count().show()


def republish(spark: SparkSession, args: Arguments) -> None:
    """Apply edits to a published dataset as a new release, embedding only the changed rows."""
    root, _, name = args.dataset.rstrip("/").rpartition("/")
    releases = Releases(
        spark, root or ".", name, _build_embedder(spark, args), args.dim
    )
    is_new = releases.apply_edits(
        read_table(spark, args.edits, SCHEMAS["corpus_edits"])
    )
    print(
        f"{'new' if is_new else 'unchanged'} release: {require_version(spark, releases.path)}"
    )
    show_releases(spark, args)


def show_releases(spark: SparkSession, args: Arguments) -> None:
    """List a dataset's current, replaced and aborted releases, with their sizes in bytes."""
    for folder in list_releases(spark, args.dataset.rstrip("/")):
        print(f"{folder.state:<8} {folder.n_bytes:>15} {folder.path}")


def begin_history(spark: SparkSession, args: Arguments) -> None:
    """Publish a corpus as release 0 of a dataset whose later releases are stored as deltas."""
    _open_history(spark, args).begin(
        _corpus(spark, args), _build_embedder(spark, args), args.dim
    )
    print(f"{_open_history(spark, args).load(0).count()} rows in release 0")


def extend_history(spark: SparkSession, args: Arguments) -> None:
    """Add a release for each week of edits not yet applied to the dataset's history."""
    edits = read_table(spark, args.edits, SCHEMAS["corpus_edits"])
    print(
        f"new releases: {list(_open_history(spark, args).apply_edits(edits, _build_embedder(spark, args)))}"
    )


def export_release(spark: SparkSession, args: Arguments) -> None:
    """Export one release of a history as a plain dataset sorted by position, for external tools."""
    rows = write_table(
        sort_by_position(_open_history(spark, args).load(args.release)), args.output
    )
    print(f"{rows.count()} rows in {args.output}")


def release_ground_truth(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the exact neighbours of a history's test rows to its latest release."""
    history = _open_history(spark, args)
    search_settings = _get_search_settings(args)
    truth = ReleaseGroundTruth(
        history,
        args.output,
        metric=METRICS[args.metric],
        reserve=args.reserve,
        **search_settings,
    )
    for number in truth.catch_up():
        print(
            f"release {number}: {truth.n_full_searches(number)} test rows searched in full"
        )
    if args.bundle:
        release = history.newest if args.release is None else args.release
        _show_bundle(truth.export(release, args.bundle))


def verify_bundles(spark: SparkSession, args: Arguments) -> None:
    """Verify the neighbour lists of external bundles against the bundles' own vectors."""
    vectors = read_table(spark, args.vectors, SCHEMAS["bundle_vectors"])
    lists = read_table(spark, args.lists, SCHEMAS["bundle_lists"])
    settings = (
        args.length or infer_dimension(vectors),
        args.k or DEFAULT_K,
        args.tolerance,
    )
    bundle_jobs.verify_bundles(vectors, lists, args.output, *settings).summary.show(
        truncate=False
    )


def recover_ids(spark: SparkSession, args: Arguments) -> None:
    """Match the vectors of external bundles against a dataset to map their indices to entities."""
    vectors = read_table(spark, args.vectors, SCHEMAS["bundle_vectors"])
    dataset = read_table(spark, args.dataset, SCHEMAS["dataset_rows"])
    dim = args.length or infer_dimension(vectors)
    bundle_jobs.recover_ids(vectors, dataset, args.output, dim).groupBy(
        "status"
    ).count().show()


def audit(spark: SparkSession, args: Arguments) -> None:
    """Validate the contents of every shard in a folder against its file name."""
    audited = write_table(audit_shards(_shards(spark, args).files()), args.output)
    audited.groupBy("dim", "status").count().orderBy("dim", "status").show()


def inventory(spark: SparkSession, args: Arguments) -> None:
    """Build the manifest of an externally written shard folder, so jobs can skip listing it."""
    _shards(spark, args).take_inventory()
    print(
        f"{_shards(spark, args).files().count()} files in the manifest of {args.shards}"
    )


def rechunk(spark: SparkSession, args: Arguments) -> None:
    """Rewrite shards of mixed chunk sizes to a uniform chunk size."""
    manifest = rechunk_shards(_shards(spark, args), args.output, args.rows_per_shard)
    print(f"{manifest.count()} shards in {args.output}")


def validate(spark: SparkSession, args: Arguments) -> None:
    """Validate a dataset's vectors and quarantine the invalid ones."""
    dataset = read_table(spark, args.dataset, SCHEMAS["dataset_rows"])
    dim = args.length or infer_dimension(dataset)
    validated = validate_dataset(dataset, args.output, dim, strict=args.strict)
    validated.groupBy("status").count().show()


def train_text_model(spark: SparkSession, args: Arguments) -> None:
    """Train a text model on a corpus, for offline embedding."""
    model = publish_text_model(
        _corpus(spark, args), args.output, args.max_dim, args.features
    )
    print(f"{len(model.features)} features in {args.output}")


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a folder of tables."""
    result = get_all_queries()[args.name](spark, args.tables)
    (write_table(result, args.save) if args.save else result).show()


OPTIONS = {
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--tables": {"required": True, "help": "folder of <table>.parquet"},
    "--save": {"help": "also store the result as a table here"},
    "--output": {"required": True, "help": "folder to write to"},
    "--source": {"required": True, "help": "file or folder to read"},
    "--source-format": {"choices": ["parquet", "json"], "default": "parquet"},
    "--split": {"default": DEFAULT_SPLIT, "help": "split of the snapshot to use"},
    "--limit": {"type": int, "help": "use only the split's first rows"},
    "--corpus": {"required": True, "help": "corpus table, or CSV file or folder"},
    "--corpus-format": {"choices": ["parquet", "csv"], "default": "parquet"},
    "--edits": {"required": True, "help": "table of edits"},
    "--pending-edits": {
        "help": "for a folder without a ledger: edits that are not merged yet"
    },
    "--revision": {
        "required": True,
        "help": "name of this refresh; reuse it only to resume",
    },
    "--skiprows": {
        "type": int,
        "default": 0,
        "help": "first position; moved up to a chunk start",
    },
    "--nrows": {"type": int, "help": "number of positions to use; all by default"},
    "--model": {"required": True, "help": "name of the model"},
    "--dim": {"type": int, "default": DEFAULT_DIM, "help": "elements in a vector"},
    "--dims": {
        "type": int,
        "nargs": "+",
        "required": True,
        "help": "one or more dimensions",
    },
    "--only": {
        "type": int,
        "nargs": "+",
        "metavar": "DIM",
        "help": "all dimensions by default",
    },
    "--max-dim": {
        "type": int,
        "default": 64,
        "help": "most elements that the model can give",
    },
    "--features": {
        "type": int,
        "default": N_FEATURES,
        "help": "slots that words are hashed to",
    },
    "--chunk-size": {
        "type": int,
        "default": DEFAULT_CHUNK_SIZE,
        "help": "rows in a request",
    },
    "--concurrency": {
        "type": int,
        "help": "most requests in flight; one per core by default",
    },
    "--attempts": {
        "type": int,
        "default": RetryPolicy.attempts,
        "help": "tries for each chunk",
    },
    "--time-limit": {
        "type": float,
        "default": CALL_TIMEOUT_SECONDS,
        "help": "seconds per chunk",
    },
    "--retry-failed": {
        "action": "store_true",
        "help": "only the newest report's failed chunks",
    },
    "--reports": {"help": "folder of reports to retry from, if not <output>/reports"},
    "--shards": {"required": True, "help": "folder of NPY shards"},
    "--shard-prefix": {
        "help": "what precedes _dim_ in the names of shards; a folder remembers it"
    },
    "--rows-per-shard": {"type": int, "default": EXPORT_CHUNK_SIZE},
    "--dataset": {"required": True, "help": "published dataset"},
    "--release": {"type": int, "help": "number of a release; the newest by default"},
    "--reserve": {
        "type": int,
        "default": DEFAULT_RESERVE,
        "help": "spare neighbours in a list",
    },
    "--bundle": {"help": "also write the ground-truth bundle of --release here"},
    "--id-column": {
        "default": "pos",
        "help": "unique integer column; stored order if absent",
    },
    "--length": {"type": int, "help": "elements in a vector; costs a scan if left out"},
    "--max-vectors": {"type": int, "help": "use only the dataset's first rows"},
    "--test-size": {
        "type": int,
        "help": "test rows; a tenth, at most 10000, by default",
    },
    "--k": {"type": int, "help": "neighbours for each test row; 100 by default"},
    "--seed": {"type": int, "default": DEFAULT_SEED, "help": "seed of the split"},
    "--order-column": {
        "help": "split in the order of this column instead of by the seed"
    },
    "--metric": {"choices": sorted(METRICS), "default": "cosine"},
    "--stages": {
        "type": int,
        "help": "steps of the search that a restart keeps; set by its size",
    },
    "--queries": {"required": True, "help": "table of query_id and embedding"},
    "--row-id": {"default": "pos", "help": "unique integer column of the dataset"},
    "--vectors": {
        "required": True,
        "help": "table of the bundles' train and test vectors",
    },
    "--lists": {"required": True, "help": "table of the bundles' neighbour lists"},
    "--tolerance": {
        "type": float,
        "default": bundle_jobs.TOLERANCE,
        "help": "error of a distance",
    },
    "--npy": {"help": "also export the four matrices as NPY files here"},
    "--strict": {"action": "store_true", "help": "fail if any row is not accepted"},
}

# Commands that compute embeddings require exactly one of these options.
MODEL_SOURCE_OPTIONS = {
    "--service": {
        "metavar": "URL",
        "help": "embeddings endpoint; needs EMBEDDING_API_KEY",
    },
    "--factory": {
        "metavar": "MODULE:NAME",
        "help": "callable from the model's name to a model",
    },
    "--text-model": {"metavar": "PATH", "help": "output of train-text-model"},
    "--stand-in": {
        "action": "store_true",
        "help": "rehearse with meaningless, free vectors",
    },
}

SNAPSHOT_FLAGS = ["--source", "--source-format", "--split", "--limit"]
CORPUS_FLAGS = ["--corpus", "--corpus-format"]
EMBEDDER_FLAGS = [
    "--model",
    "--chunk-size",
    "--concurrency",
    "--attempts",
    "--time-limit",
]
SEARCH_FLAGS = ["--test-size", "--k", "--seed"]
STAGED_SEARCH_FLAGS = ["--metric", "--stages"]
BUNDLE_FLAGS = ["--bundle", "--release"]
ROW_RANGE_FLAGS = ["--skiprows", "--nrows"]
RETRY_FLAGS = ["--retry-failed", "--reports"]
SHARD_FLAGS = ["--shards", "--shard-prefix"]
DATASET_FLAGS = ["--dataset", "--id-column", "--length", "--max-vectors"]

COMMANDS = {
    prepare: [*SNAPSHOT_FLAGS, "--output"],
    embed: [
        *CORPUS_FLAGS,
        *EMBEDDER_FLAGS,
        *ROW_RANGE_FLAGS,
        *RETRY_FLAGS,
        "--dim",
        "--shard-prefix",
        "--output",
    ],
    publish: [
        *CORPUS_FLAGS,
        *SHARD_FLAGS,
        "--model",
        "--only",
        "--chunk-size",
        "--nrows",
        "--output",
    ],
    ground_truth: [
        *DATASET_FLAGS,
        *SEARCH_FLAGS,
        "--order-column",
        *STAGED_SEARCH_FLAGS,
        "--npy",
        "--output",
    ],
    neighbors: [
        "--queries",
        "--dataset",
        "--row-id",
        "--length",
        "--k",
        *STAGED_SEARCH_FLAGS,
        "--output",
    ],
    run_all: [*SNAPSHOT_FLAGS, *EMBEDDER_FLAGS, "--dim", *SEARCH_FLAGS, "--output"],
    variants: [*CORPUS_FLAGS, *EMBEDDER_FLAGS, "--dims", "--output"],
    repair: [*CORPUS_FLAGS, *SHARD_FLAGS, *EMBEDDER_FLAGS, "--dims", "--output"],
    ingest_csv: ["--source", "--output"],
    scan_csv: ["--source", "--strict", "--output"],
    refresh: [
        *CORPUS_FLAGS,
        *EMBEDDER_FLAGS,
        "--pending-edits",
        "--revision",
        "--dims",
        "--output",
    ],
    merge_edits: [*CORPUS_FLAGS, "--edits", "--output"],
    republish: ["--dataset", "--edits", *EMBEDDER_FLAGS, "--dim"],
    show_releases: ["--dataset"],
    begin_history: [*CORPUS_FLAGS, "--dataset", *EMBEDDER_FLAGS, "--dim"],
    extend_history: ["--dataset", "--edits", *EMBEDDER_FLAGS, "--dim"],
    export_release: ["--dataset", "--release", "--output"],
    release_ground_truth: [
        "--dataset",
        *SEARCH_FLAGS,
        "--metric",
        "--reserve",
        *BUNDLE_FLAGS,
        "--output",
    ],
    verify_bundles: [
        "--vectors",
        "--lists",
        "--length",
        "--k",
        "--tolerance",
        "--output",
    ],
    recover_ids: ["--vectors", "--dataset", "--length", "--output"],
    audit: [*SHARD_FLAGS, "--output"],
    inventory: SHARD_FLAGS,
    rechunk: [*SHARD_FLAGS, "--rows-per-shard", "--output"],
    validate: ["--dataset", "--length", "--strict", "--output"],
    train_text_model: [*CORPUS_FLAGS, "--max-dim", "--features", "--output"],
    query: ["name", "--tables", "--save"],
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(
        "embedmill", description="Embedding datasets on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit has set it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting; repeatable",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        if set(EMBEDDER_FLAGS) <= set(options):
            model_sources = subparser.add_mutually_exclusive_group(required=True)
            for option, settings in MODEL_SOURCE_OPTIONS.items():
                model_sources.add_argument(option, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("embedmill").setLevel(logging.INFO)
    try:
        settings = dict(setting.split("=", 1) for setting in args.conf)
        args.run(
            SparkSession.getActiveSession() or build_session(args.master, settings),
            args,
        )
    except HANDLED_ERRORS as error:
        print(f"embedmill: {error}", file=sys.stderr)
        return 1
    return 0


def _corpus(spark: SparkSession, args: Arguments) -> DataFrame:
    return corpus_jobs.read_corpus(spark, args.corpus, args.corpus_format)


def _shards(spark: SparkSession, args: Arguments) -> ShardFolder:
    return ShardFolder(spark, args.shards, args.shard_prefix)


def _open_history(spark: SparkSession, args: Arguments) -> DatasetHistory:
    root, _, name = args.dataset.rstrip("/").rpartition("/")
    return DatasetHistory(spark, root or ".", name)


def _build_embedder(spark: SparkSession, args: Arguments) -> Embedder:
    retry = RetryPolicy(args.attempts, args.time_limit)
    if args.service:
        model = HostedModel(args.service, args.model)
        model.check(args.dim if "dim" in args else max(args.dims), retry)
    elif args.factory:
        model = pkgutil.resolve_name(args.factory)(args.model)
    elif args.text_model:
        model = load_text_model(spark, args.text_model, args.model)
    else:
        model = DigestModel(args.model)
    compact = bool(args.service)
    return Embedder(
        model, args.chunk_size, args.concurrency, retry, compact_shards=compact
    )


def _get_search_settings(args: Arguments) -> dict[str, int | None]:
    return {"test_size": args.test_size, "k": args.k, "seed": args.seed}


def _show_run(run: embed_jobs.EmbeddingRun) -> None:
    if run.summaries.isEmpty():
        print("there is no chunk to embed")
        return
    run.summaries.drop("folder", "finished_at").show(truncate=False)
    failed = run.outcomes.filter("status = 'failed'").select("chunk_start", "error")
    if not failed.isEmpty():
        failed.orderBy("chunk_start").show(SAMPLE_SIZE, truncate=100)


def _show_bundle(bundle: Bundle) -> None:
    row_counts = ", ".join(
        f"{bundle.part(name).count()} {name}" for name in PART_SCHEMAS
    )
    print(f"{row_counts} rows in {bundle.folder}")
