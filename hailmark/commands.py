"""Job entry points for schedulers. Options are limited to paths and simple values."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import Annotated

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce

from hailmark.functions.calendar import wall_clock_literal
from hailmark.ingestion.catalog import BATCH_SIZE
from hailmark.ingestion.log import report_messages
from hailmark.market.share import company_metrics
from hailmark.models import eta
from hailmark.plans import compaction, publish, redelivery, verification, yearly
from hailmark.plans import preprocess as preprocessing
from hailmark.plans.history import publish_history
from hailmark.plans.ingest import FILES_PER_STEP, IngestRun
from hailmark.quality import validation
from hailmark.queries import get_all_queries, parse_parameters
from hailmark.sources import schemas
from hailmark.sources.base_table import base_table, read_base_trips
from hailmark.sources.database import read_records
from hailmark.sources.filesystem import require_disjoint_paths
from hailmark.sources.lake import Lake
from hailmark.sources.metric_files import ETA_ROWS
from hailmark.sources.metric_tables import company_metrics_table, zone_ranking_table
from hailmark.sources.publishers import PublishedFiles
from hailmark.sources.raw_files import METRIC_COLUMNS, read_raw_trips
from hailmark.sources.tables import read_with_schema
from hailmark.streaming import base as base_streams
from hailmark.streaming import metrics as metric_streams
from hailmark.streaming import quotes, status
from hailmark.streaming.files import stream_files, stream_trips
from hailmark.trips import decode_trips
from hailmark.zones.popularity import zone_ranking

COMMANDS: dict[str, Callable[..., None]] = {}

_TRIP_STREAMS = {
    "base": (base_streams.append_to_base, base_table),
    "editions": (base_streams.apply_editions, base_table),
    "company-metrics": (metric_streams.keep_company_metrics, company_metrics_table),
    "zone-ranking": (metric_streams.keep_zone_ranking, zone_ranking_table),
    "hourly-demand": (
        metric_streams.keep_hourly_demand,
        metric_streams.hourly_demand_table,
    ),
}

# Option types shared by several commands, annotated with their help text.
BaseTable = Annotated[str, "root of the base table"]
BatchSize = Annotated[int, "catalog ids per run"]
Catalog = Annotated[
    str, "the files to load (id, dataset_link): a Parquet table or a JDBC URL"
]
Checkpoint = Annotated[str, "folder in which the stream keeps its progress"]
MetricsHistoryTable = Annotated[str, "root of the company metrics table"]
LakeRoot = Annotated[str, "root of the lake"]
MeanWaitsTable = Annotated[str, "table of the stored mean waits"]
MetricsFolder = Annotated[str, "folder that holds a folder of CSV files per metric"]
ModelFolder = Annotated[str, "folder of the saved model"]
PublishedFilesRoot = Annotated[
    str | None, "folder or bucket with the files whose links Spark cannot open"
]
RankingTable = Annotated[str, "root of the zone ranking table"]
RawFiles = Annotated[str, "a raw trip file, or a folder with such files at any depth"]
RowsPerFile = Annotated[int, "most rows in one file"]
OutputTable = Annotated[str, "root of the table to write"]


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI command, replacing underscores in its name with dashes."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _choose[T](choices: Mapping[str, T], name: str) -> T:
    if name not in choices:
        raise SystemExit(f"{name!r} is none of: {', '.join(choices)}")
    return choices[name]


def _create_ingest_run(
    spark: SparkSession,
    lake: str,
    catalog: str,
    published: str | None,
    logical_date: datetime | None,
) -> IngestRun:
    return IngestRun(
        Lake(spark, lake),
        read_records(spark, "dataset_meta", catalog),
        PublishedFiles(spark, published),
        logical_date or datetime.now(),
    )


@command
def daily(
    spark: SparkSession,
    lake: LakeRoot,
    catalog: Catalog,
    logical_date: Annotated[
        datetime, "time the run stands for; give the same one to resume it"
    ],
    published: PublishedFilesRoot = None,
    batch_size: BatchSize = BATCH_SIZE,
) -> None:
    """Ingest the next batch, then analyze the latest year."""
    _create_ingest_run(spark, lake, catalog, published, logical_date).daily(batch_size)


@command
def ingest(
    spark: SparkSession,
    lake: LakeRoot,
    catalog: Catalog,
    published: PublishedFilesRoot = None,
    batch_size: BatchSize = BATCH_SIZE,
) -> None:
    """Ingest and log the next batch of catalog files after the cursor."""
    result = _create_ingest_run(spark, lake, catalog, published, None).next_batch(
        batch_size
    )
    result.show(batch_size, truncate=False)


@command
def catch_up(
    spark: SparkSession,
    lake: LakeRoot,
    catalog: Catalog,
    published: PublishedFilesRoot = None,
    files_per_step: Annotated[int, "files to read in one pass"] = FILES_PER_STEP,
) -> None:
    """Ingest and log every pending catalog file, including failures that the cursor skipped."""
    _create_ingest_run(spark, lake, catalog, published, None).catch_up(files_per_step)


@command
def land(spark: SparkSession, src: RawFiles, lake: LakeRoot) -> None:
    """Land raw trip files in the lake by year, bypassing the catalog and ingest log."""
    Lake(spark, lake).store.land(read_raw_trips(spark, src, keep_others=True))


@command
def append_log(
    spark: SparkSession,
    src: Annotated[str, "Parquet table of finished fetches"],
    lake: LakeRoot,
    catalog: Catalog,
    batch_id: Annotated[
        str | None, "name of this append; one used before appends nothing"
    ] = None,
) -> None:
    """Append messages for a table of completed fetches to the lake's ingest log."""
    reports = read_with_schema(spark, "fetch_reports", src)
    messages = report_messages(reports, read_records(spark, "dataset_meta", catalog))
    Lake(spark, lake).log.append(messages, batch_id)


@command
def import_log(
    spark: SparkSession,
    src: Annotated[str, "the log to copy: a Parquet table or a JDBC URL"],
    lake: LakeRoot,
    batch_id: Annotated[
        str, "name of this import; one used before appends nothing"
    ] = "import",
) -> None:
    """Import an existing ingest log into the lake so ingestion resumes from its cursor."""
    Lake(spark, lake).log.append(read_records(spark, "dataset_log", src), batch_id)


@command
def analyze(
    spark: SparkSession,
    lake: LakeRoot,
    year: Annotated[int | None, "source year; the latest if not given"] = None,
) -> None:
    """Write the base table and the four metric outputs for one source year."""
    if year is None:
        yearly.analyze_latest(Lake(spark, lake))
    else:
        yearly.analyze_year(Lake(spark, lake), year)


@command
def analyze_stale(spark: SparkSession, lake: LakeRoot) -> None:
    """Analyze years that have received files since their last analysis, e.g. after a catch-up."""
    yearly.analyze_stale(Lake(spark, lake))


@command
def backfill(
    spark: SparkSession,
    lake: LakeRoot,
    name: Annotated[
        str, "a new name rebuilds all years, an earlier one only those left open"
    ],
) -> None:
    """Analyze every source year; reuse a name to resume an interrupted backfill."""
    yearly.backfill(Lake(spark, lake), name)


@command
def verify(
    spark: SparkSession,
    lake: LakeRoot,
    year: Annotated[int | None, "source year; all if not given"] = None,
) -> None:
    """Fail unless the outputs account for every landed trip."""
    data_lake = Lake(spark, lake)
    verification.verify_outputs(
        data_lake, data_lake.store.years() if year is None else [year]
    )


@command
def combine_years(spark: SparkSession, lake: LakeRoot, output: MetricsFolder) -> None:
    """Combine the market shares and zone rankings of all source years after they are analyzed."""
    publish_history(Lake(spark, lake), output)


@command
def preprocess(
    spark: SparkSession,
    src: RawFiles,
    output: BaseTable,
    only_named_months: Annotated[
        bool, "drop trips of months that no file is named for"
    ] = False,
    drop_other_files: Annotated[
        bool, "replace even months with rows of other files"
    ] = False,
) -> None:
    """Load raw trip files into the base table, overwriting the month partitions they cover."""
    require_disjoint_paths(spark, src, output)
    preprocessing.preprocess(
        spark,
        src,
        output,
        only_named_months=only_named_months,
        drop_other_files=drop_other_files,
    )


@command
def average_wait(spark: SparkSession, src: BaseTable, output: MetricsFolder) -> None:
    """Publish the mean wait per company and month from a base table."""
    publish.publish_average_wait(spark, src, output)


@command
def market_share(spark: SparkSession, src: BaseTable, output: MetricsFolder) -> None:
    """Publish the market share per company and month from a base table."""
    publish.publish_market_share(spark, src, output)


@command
def popular_location(
    spark: SparkSession, src: BaseTable, output: MetricsFolder
) -> None:
    """Publish the monthly zone ranking from a base table."""
    publish.publish_popular_location(spark, src, output)


@command
def eta_rows(
    spark: SparkSession,
    src: BaseTable,
    output: MetricsFolder,
    files: Annotated[
        int | None, "number of files to write, at the cost of a shuffle"
    ] = None,
    rows_per_file: RowsPerFile = publish.ETA_ROWS_PER_FILE,
) -> None:
    """Publish per-trip wait times for model training from a base table."""
    publish.publish_eta_rows(
        spark, src, output, files=files, rows_per_file=rows_per_file
    )


@command
def quarantine(
    spark: SparkSession,
    src: RawFiles,
    zones: Annotated[str, "Parquet table of the known zones"],
    accepted: Annotated[str, "table to write the sound trips to"],
    rejected: Annotated[str, "table to write the other trips to, with their verdicts"],
) -> None:
    """Validate raw trips and write valid and rejected rows to separate tables."""
    require_disjoint_paths(spark, src, zones, accepted, rejected)
    raw = read_raw_trips(spark, src, keep_others=True)
    validation.quarantine(
        raw, read_with_schema(spark, "zones", zones), accepted, rejected
    )


@command
def store_metrics(
    spark: SparkSession,
    base: BaseTable,
    history: MetricsHistoryTable,
    ranking: RankingTable,
) -> None:
    """Build the company metrics and zone ranking tables that apply-deliveries maintains."""
    require_disjoint_paths(spark, base, history, ranking)
    trips = read_base_trips(spark, base)
    company_metrics_table(spark, history).overwrite(company_metrics(trips))
    zone_ranking_table(spark, ranking).overwrite(zone_ranking(trips))


@command
def apply_deliveries(
    spark: SparkSession,
    src: RawFiles,
    base: BaseTable,
    history: Annotated[str | None, "company metrics table to update as well"] = None,
    ranking: Annotated[str | None, "zone ranking table to update as well"] = None,
    delivered_at: Annotated[
        datetime | None, "delivery time of the rows that carry none"
    ] = None,
) -> None:
    """Merge corrected and new raw files into the base table and the metric tables."""
    raw = read_raw_trips(spark, src, columns=(*METRIC_COLUMNS, "delivered_at"))
    if delivered_at:
        raw = raw.withColumn(
            "delivered_at", coalesce("delivered_at", wall_clock_literal(delivered_at))
        )
    redelivery.apply_deliveries(
        base_table(spark, base),
        decode_trips(raw),
        company_metrics_table(spark, history) if history else None,
        zone_ranking_table(spark, ranking) if ranking else None,
    )


@command
def publish_stored(
    spark: SparkSession,
    history: MetricsHistoryTable,
    ranking: RankingTable,
    output: MetricsFolder,
) -> None:
    """Publish the three monthly summaries from the metric tables, without scanning trip data."""
    tables = company_metrics_table(spark, history), zone_ranking_table(spark, ranking)
    publish.publish_stored(*tables, output)


@command
def compact(
    spark: SparkSession,
    base: BaseTable,
    rows_per_file: RowsPerFile = compaction.MAX_ROWS_PER_FILE,
) -> None:
    """Compact month partitions of the base table that have too many or oversized files."""
    compaction.compact(base_table(spark, base), rows_per_file)


@command
def stream(
    spark: SparkSession,
    table: Annotated[str, f"what to keep current: {', '.join(_TRIP_STREAMS)}"],
    src: RawFiles,
    output: OutputTable,
    checkpoint: Checkpoint,
    files_per_batch: Annotated[int | None, "most files in one batch"] = None,
) -> None:
    """Incrementally update a table from new raw trip files in a directory."""
    run_stream, table_factory = _choose(_TRIP_STREAMS, table)
    trips = stream_trips(spark, src, files_per_batch, checkpoint)
    run_stream(trips, table_factory(spark, output), checkpoint)


@command
def stream_eta_rows(
    spark: SparkSession,
    src: RawFiles,
    output: MetricsFolder,
    checkpoint: Checkpoint,
    rows_per_file: RowsPerFile = publish.ETA_ROWS_PER_FILE,
) -> None:
    """Append wait times from new raw trip files in a directory to the training export."""
    trips = stream_trips(spark, src, checkpoint=checkpoint)
    metric_streams.append_eta_rows(trips, output, checkpoint, rows_per_file)


@command
def stream_status(
    spark: SparkSession,
    lake: LakeRoot,
    catalog: Catalog,
    output: OutputTable,
    checkpoint: Checkpoint,
) -> None:
    """Incrementally update the loading status table from the lake's ingest log."""
    log = stream_files(spark, Lake(spark, lake).log.root, schemas.DATASET_LOG_SCHEMA)
    table = status.loading_status_table(spark, output)
    status.upsert_loading_status(
        log, read_records(spark, "dataset_meta", catalog), table, checkpoint
    )


@command
def store_means(spark: SparkSession, base: BaseTable, means: MeanWaitsTable) -> None:
    """Store mean wait times from a base table for use by stream-quotes."""
    require_disjoint_paths(spark, base, means)
    quotes.store_mean_waits(read_base_trips(spark, base), means)


@command
def stream_quotes(
    spark: SparkSession,
    src: RawFiles,
    means: MeanWaitsTable,
    output: OutputTable,
    checkpoint: Checkpoint,
) -> None:
    """Estimate a wait time for every request in a directory's new raw trip files."""
    requests = stream_trips(spark, src, checkpoint=checkpoint)
    quotes.quote_requests(requests, means, output, checkpoint)


@command
def train_eta(spark: SparkSession, src: MetricsFolder, model: ModelFolder) -> None:
    """Train an ETA model on the output of eta-rows and save it to a new directory."""
    eta.train_eta_model(ETA_ROWS.read(spark, src)).save(spark, model)


@command
def score_eta(
    spark: SparkSession, src: MetricsFolder, model: ModelFolder, output: OutputTable
) -> None:
    """Score the output of eta-rows with a saved model and write predicted and actual waits."""
    trained_model = eta.WaitModel.load(spark, model)
    eta.score_eta_model(trained_model, ETA_ROWS.read(spark, src)).write.parquet(output)


@command
def query(
    spark: SparkSession,
    name: Annotated[str, "one of the queries below"],
    data: Annotated[
        str, "folder of the input tables, each as NAME.parquet, or the root of a lake"
    ],
    output: Annotated[str | None, "new folder for the result"] = None,
    param: Annotated[
        Sequence[str], "KEY=VALUE for a parameter of the query; may be repeated"
    ] = (),
) -> None:
    """Run a query on a data directory; write the result to a new Parquet table or preview it."""
    query_fn = _choose(get_all_queries(), name)
    try:
        query_kwargs = parse_parameters(query_fn, param)
    except ValueError as error:
        raise SystemExit(str(error)) from error
    result = query_fn(spark, data, **query_kwargs)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)
