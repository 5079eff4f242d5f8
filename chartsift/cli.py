"""Command-line interface. Run ``python -m chartsift``, or pass this package's ``__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from chartsift import learning, plans, streaming
from chartsift.period import Period
from chartsift.plans.audit.reports import VIEWER_URL, run_audit
from chartsift.plans.collection.patient_files import patient_files
from chartsift.plans.collection.promotion import promote
from chartsift.plans.collection.releases import changed_between
from chartsift.plans.collection.withdrawal import withdraw
from chartsift.plans.reconcile.deliveries import (
    check_folders,
    list_changed_cells,
    list_changed_rows,
)
from chartsift.plans.search.keywords import search_snapshot
from chartsift.plans.vocabulary.stored import StoredVocabulary
from chartsift.runtime import build_session
from chartsift.sources.files import WRITE_MODES, read_dictionary, store
from chartsift.sources.intake import load_delimited
from chartsift.sources.tree_writer import STATUS_WRITTEN, write_text_tree
from chartsift.sources.trees import read_text_tree
from chartsift.sources.warehouse import (
    BILLING,
    CURRENT,
    NEXT,
    PATIENTS,
    SYNONYMS,
    Warehouse,
)


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose only required parameters are ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming, learning):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if required == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def _audit(options: argparse.Namespace) -> int:
    warehouse = Warehouse(build_session(), options.data_dir)
    custom_dictionary = options.dictionary and read_dictionary(
        warehouse.spark, options.dictionary, options.separator
    )
    stored_vocabulary = options.vocabulary_dir and StoredVocabulary(
        warehouse.spark, options.vocabulary_dir
    )
    report_df = run_audit(
        warehouse.documents(options.snapshot),
        custom_dictionary or warehouse.dictionary(),
        options.start,
        options.end,
        options.output_dir,
        sans_atcd=options.sans_atcd,
        sans_negation=options.sans_negation,
        sans_hypothese=options.sans_hypothese,
        billing=warehouse.table(BILLING) if options.with_groups else None,
        search_syntax=options.search_syntax,
        vocabulary=stored_vocabulary.known_words() if stored_vocabulary else None,
        synonyms=warehouse.table(SYNONYMS) if options.synonyms else None,
        viewer_url=options.viewer_url,
        file_format=options.format,
    )
    print(f"{report_df.count()} findings")
    return 0


def _search(options: argparse.Namespace) -> int:
    warehouse = Warehouse(build_session(), options.data_dir)
    result = search_snapshot(
        warehouse,
        options.keywords,
        options.snapshot,
        patients=options.patient,
        tags_free_of=options.free_of,
        search_syntax=True,
        synonyms=warehouse.table(SYNONYMS) if options.synonyms else None,
        max_documents=options.max_documents,
    )
    hits_df = store(result.hits, f"{options.output_dir}/hits")
    rejected_df = store(result.set_aside, f"{options.output_dir}/set_aside")
    print(f"{hits_df.count()} hits, {rejected_df.count()} keywords set aside")
    return 0


def _compare(options: argparse.Namespace) -> int:
    compare_args = build_session(), options.expected_dir, options.actual_dir
    read_options = {
        "encoding": options.encoding,
        "separator": options.separator,
        "ignore": options.ignore,
    }
    comparison = check_folders(
        *compare_args, options.threshold, **read_options, output_dir=options.output_dir
    )
    if options.list_cells:
        store(
            list_changed_cells(*compare_args, **read_options),
            f"{options.output_dir}/cells",
        )
    if options.key:
        store(
            list_changed_rows(*compare_args, options.key, **read_options),
            f"{options.output_dir}/rows",
        )
    print("passed" if comparison.passed else "failed")
    return 0 if comparison.passed else 1


def _load(options: argparse.Namespace) -> int:
    read_options = {"encoding": options.encoding, "separator": options.separator}
    files_df = load_delimited(
        build_session(),
        options.source_dir,
        options.schema,
        options.output_dir,
        **read_options,
    ).files
    agg_exprs = (
        "zeroifnull(sum(loaded_rows))",
        "zeroifnull(sum(rejected_rows))",
        "count_if(status != 'loaded')",
    )
    loaded_rows, rejected_rows, error_files = files_df.selectExpr(*agg_exprs).first()
    print(
        f"{loaded_rows} rows loaded, {rejected_rows} rejected, {error_files} files with faults"
    )
    return 1 if error_files else 0


def _publish(options: argparse.Namespace) -> int:
    source, target = (
        Warehouse(build_session(), path)
        for path in (options.data_dir, options.output_dir)
    )
    version = target.publish(source.documents(options.snapshot), options.snapshot)
    if source.has(PATIENTS, options.snapshot):
        target.publish_patients(
            source.table(PATIENTS, options.snapshot), options.snapshot
        )
    print(f"version {version.number}: {version.rows} documents")
    return 0


def _promote(options: argparse.Namespace) -> int:
    version = promote(Warehouse(build_session(), options.data_dir), options.snapshot)
    print(f"version {version.number}: {version.rows} documents")
    return 0


def _withdraw(options: argparse.Namespace) -> int:
    warehouse = Warehouse(build_session(), options.data_dir)
    for name, version in withdraw(
        warehouse, options.patients, options.snapshot
    ).items():
        print(f"version {version.number} of {name}: {version.rows} rows")
    return 0


def _versions(options: argparse.Namespace) -> int:
    warehouse = Warehouse(build_session(), options.data_dir)
    if options.restore is not None:
        warehouse.restore(options.restore, options.snapshot)
    for version in warehouse.versions(snapshot=options.snapshot).history():
        print(f"version {version.number}: {version.rows} documents in {version.folder}")
    return 0


def _changes(options: argparse.Namespace) -> int:
    warehouse = Warehouse(build_session(), options.data_dir)
    changes_df = changed_between(
        warehouse, options.older, options.newer, options.snapshot
    )
    print(
        f"{store(changes_df, f'{options.output_dir}/changes').count()} documents differ"
    )
    return 0


def _patient(options: argparse.Namespace) -> int:
    files_df = patient_files(
        Warehouse(build_session(), options.data_dir), options.patients, options.snapshot
    )
    print(f"{store(files_df, f'{options.output_dir}/files').count()} documents")
    return 0


def _transcode(options: argparse.Namespace) -> int:
    texts_df = read_text_tree(
        build_session(), options.source_dir, options.source_encoding
    )
    status_df = write_text_tree(
        texts_df, f"{options.output_dir}/files", options.encoding, options.mode
    )
    skipped = store(
        status_df.where(status_df.status != STATUS_WRITTEN),
        f"{options.output_dir}/set_aside",
    ).count()
    print(f"{status_df.count() - skipped} files written, {skipped} set aside")
    return 1 if skipped else 0


def _jobs(_: argparse.Namespace) -> int:
    for name, job in get_builtin_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run(options: argparse.Namespace) -> int:
    job = get_builtin_jobs().get(options.job)
    if job is None:
        raise ValueError(
            f"there is no job {options.job!r}; the command 'jobs' lists them"
        )
    job_params = inspect.signature(job).parameters
    job_kwargs = (
        {"output_dir": options.output_dir} if "output_dir" in job_params else {}
    )
    if options.period:
        if "period" not in job_params:
            raise ValueError(f"{options.job} takes no period")
        job_kwargs["period"] = Period(*options.period)
    result_df = store(
        job(build_session(), options.data_dir, **job_kwargs),
        f"{options.output_dir}/result",
    )
    print(f"{result_df.count()} rows")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chartsift", description="Search clinical notes and audit stay coding."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *dir_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        for dir_option in dir_options:
            subparser.add_argument(f"--{dir_option}-dir", required=True)
        return subparser

    audit = add_command(
        "audit",
        _audit,
        "list the diagnoses that notes mention and billing lacks",
        "data",
        "output",
    )
    audit.add_argument("--start", required=True, help="first discharge day, yyyy-MM-dd")
    audit.add_argument(
        "--end", required=True, help="last discharge day, at most 365 days later"
    )
    audit.add_argument(
        "--dictionary",
        help="a .xlsx, .csv or .parquet file instead of the stored dictionary",
    )
    audit.add_argument("--separator", default=",", help="of a delimited dictionary")
    audit.add_argument("--snapshot", default=CURRENT)
    audit.add_argument("--sans-atcd", action="store_true", help="ignore past history")
    audit.add_argument("--sans-negation", action="store_true", help="ignore denials")
    audit.add_argument(
        "--sans-hypothese", action="store_true", help="ignore hypotheses"
    )
    audit.add_argument(
        "--with-groups", action="store_true", help="show each stay's billing groups"
    )
    audit.add_argument(
        "--search-syntax", action="store_true", help="understand operators in keywords"
    )
    audit.add_argument(
        "--vocabulary-dir",
        help="expand fuzzy words from the counts that refresh_vocabulary keeps here",
    )
    audit.add_argument(
        "--synonyms",
        action="store_true",
        help="let synonyms stand in for parts of keywords",
    )
    audit.add_argument("--viewer-url", default=VIEWER_URL)
    audit.add_argument("--format", choices=["csv", "parquet"], default="csv")

    search = add_command(
        "search", _search, "find the sentences that match keywords", "data", "output"
    )
    search.add_argument("keywords", nargs="+", help="plain words or search syntax")
    search.add_argument("--snapshot", default=CURRENT)
    search.add_argument("--patient", action="append", help="may be repeated")
    search.add_argument(
        "--free-of", action="append", default=[], help="a tagSans tag; may be repeated"
    )
    search.add_argument(
        "--synonyms",
        action="store_true",
        help="let synonyms stand in for parts of keywords",
    )
    search.add_argument(
        "--max-documents", type=int, help="per keyword; by default there is no limit"
    )

    compare = add_command(
        "compare",
        _compare,
        "check a delivered tree; exit 1 if it differs",
        "expected",
        "actual",
        "output",
    )
    compare.add_argument(
        "--threshold", type=float, default=0, help="percent by which a text may differ"
    )
    compare.add_argument("--encoding", default="utf-8")
    compare.add_argument(
        "--ignore",
        action="append",
        default=[],
        help="a name or pattern to skip; may be repeated",
    )
    compare.add_argument("--separator", default=",", help="of delimited files")
    compare.add_argument(
        "--list-cells",
        action="store_true",
        help="also store the cells in which those differ",
    )
    compare.add_argument(
        "--key",
        action="append",
        help="also store their changed rows, paired by these columns",
    )

    load = add_command(
        "load",
        _load,
        "load delimited files as a typed table; exit 1 on any fault",
        "source",
        "output",
    )
    load.add_argument(
        "--schema", required=True, help="such as 'ipp string NOT NULL, sortie date'"
    )
    load.add_argument("--encoding", default="utf-8")
    load.add_argument("--separator", default=",")

    publish = add_command(
        "publish",
        _publish,
        "store a snapshot so that lookups read little of it",
        "data",
        "output",
    )
    publish.add_argument("--snapshot", default=CURRENT)
    promotion = add_command(
        "promote", _promote, "merge a snapshot into production in one switch", "data"
    )
    promotion.add_argument("--snapshot", default=NEXT)
    withdrawal = add_command(
        "withdraw", _withdraw, "take some patients out of a published snapshot", "data"
    )
    withdrawal.add_argument("patients", nargs="+")
    withdrawal.add_argument("--snapshot", default=CURRENT)
    versions = add_command(
        "versions", _versions, "list the published versions of a snapshot", "data"
    )
    versions.add_argument("--snapshot", default=CURRENT)
    versions.add_argument(
        "--restore",
        type=int,
        metavar="NUMBER",
        help="first switch back to this version",
    )
    changes = add_command(
        "changes",
        _changes,
        "list the documents in which two versions differ",
        "data",
        "output",
    )
    changes.add_argument("older", type=int)
    changes.add_argument("newer", type=int)
    changes.add_argument("--snapshot", default=CURRENT)

    patient = add_command(
        "patient", _patient, "assemble the files of some patients", "data", "output"
    )
    patient.add_argument("patients", nargs="+")
    patient.add_argument("--snapshot", default=CURRENT)

    transcode = add_command(
        "transcode",
        _transcode,
        "re-encode a tree; exit 1 if a file is set aside",
        "source",
        "output",
    )
    transcode.add_argument("--source-encoding", default="utf-8")
    transcode.add_argument("--encoding", default="utf-8")
    transcode.add_argument("--mode", choices=WRITE_MODES, default="overwrite")

    add_command("jobs", _jobs, "list the ready-made jobs")
    run = add_command(
        "run", _run, "run a ready-made job and store its result", "data", "output"
    )
    run.add_argument("job")
    run.add_argument("--period", nargs=2, metavar=("START", "END"))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("chartsift").setLevel(logging.INFO)
    try:
        return options.action(options)
    except ValueError as error:
        parser.error(str(error))
