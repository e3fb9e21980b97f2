"""Run one job and print its report. A source that ends in .parquet is read as a table."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from prosemill.functions.pdf import (
    PLAIN_DECODER,
    Decoder,
    python_decoder,
    read_with_pypdf,
)
from prosemill.operators.documents import PageBounds
from prosemill.operators.screening import Screening
from prosemill.operators.subsets import SUBSET_SIZE
from prosemill.plans import (
    collate,
    conversion,
    end_to_end,
    exports,
    filtering,
    final_corpus,
    inspecting,
    manifest_store,
    split,
    text_files,
)
from prosemill.plans.results import JobResult
from prosemill.reports.inspection import CORPUS_ROOT, KNOWN_ERROR_MESSAGE
from prosemill.services.judges import HostedModel, StopWordJudge, reply_log_table
from prosemill.services.ocr import HostedOcr
from prosemill.session import build_session
from prosemill.sources.storage import join_path

_QUERY_MODULES = ("files", "language", "conversion", "cleaning", "manifests", "streams")


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`prosemill.queries`, keyed by name."""
    modules = [resolve_name(f"prosemill.queries.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _decoder(name: str) -> Decoder:
    if name == "plain":
        return PLAIN_DECODER
    return python_decoder(read_with_pypdf if name == "pypdf" else resolve_name(name))


_OPTIONS: dict[str, dict[str, Any]] = {
    "--decoder": {
        "type": _decoder,
        "default": "plain",
        "help": "plain, pypdf or module:function",
    },
    "--max-files": {"type": int, "help": "take only the first candidates"},
    "--subset-size": {"type": int, "default": SUBSET_SIZE},
    "--size": {"type": int, "default": 25},
    "--seed": {"type": int, "default": 0},
    "--min-pages": {"type": int, "default": PageBounds.min_pages},
    "--max-pages": {"type": int, "default": PageBounds.max_pages},
    "--model": {
        "type": resolve_name,
        "help": "module:factory; without it, stop words decide",
    },
    "--ocr": {
        "type": resolve_name,
        "required": True,
        "help": "module:factory of the OCR client",
    },
    "--logs": {"help": "where paid replies are kept, to share them between outputs"},
    "--work-list": {"help": "a CSV whose pdf_path column names the files to take"},
    "--filter-manifest": {"required": True, "help": "says which documents are wanted"},
    "--columns": {"nargs": "+", "default": exports.TRAINING_COLUMNS},
    "--rows": {"type": int, "default": 5},
    "--replies": {
        "required": True,
        "help": "a filter run's model_replies folder, or a table",
    },
    "--path": {"help": "look up the text of exactly this pdf_path"},
    "--trial": {
        "action": "store_true",
        "help": "also draw five relevant rows for a trial OCR run",
    },
    "--known-message": {
        "default": KNOWN_ERROR_MESSAGE,
        "help": "errors that say this are known",
    },
    "--expected-root": {
        "default": CORPUS_ROOT,
        "help": "paths without this are unexpected",
    },
}
_PDF_FILTER_OPTIONS = ("--decoder", "--min-pages", "--max-pages")


class _Commands:
    """CLI subcommands, one per method.

    Each method's docstring is used as its help text, and ``OPTIONS`` lists its options.
    """

    OPTIONS = {
        "collate": ("--decoder", "--max-files"),
        "validate": ("--decoder",),
        "split": ("--subset-size",),
        "sample": ("--size", "--seed"),
        "filter": (*_PDF_FILTER_OPTIONS, "--model", "--logs", "--work-list"),
        "convert": ("--ocr", "--logs"),
        "export": ("--columns",),
        "clean_markdown": (),
        "clean_mmd": (),
        "load_manifests": (),
        "merge": (),
        "resume": ("--filter-manifest", "--ocr", "--logs"),
        "reclean": (),
        "inspect": ("--path", "--trial", "--known-message", "--expected-root"),
        "ocr_trial": ("--rows", "--seed"),
        "work_list": (*_PDF_FILTER_OPTIONS, "--replies"),
        "dedupe": ("--decoder",),
        "corpus": ("--filter-manifest",),
        "run": (*_PDF_FILTER_OPTIONS, "--model", "--ocr", "--logs"),
        "run_offline": (*_PDF_FILTER_OPTIONS, "--subset-size"),
    }

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    def _open(self, source: str) -> str | DataFrame:
        return (
            self.spark.read.parquet(source) if source.endswith(".parquet") else source
        )

    def _job(
        self, job: Callable[..., JobResult], *job_args: Any, **job_kwargs: Any
    ) -> JobResult:
        return job(
            self.spark,
            self._open(self.args.source),
            self.args.output,
            *job_args,
            **job_kwargs,
        )

    def _bounds(self) -> PageBounds:
        return PageBounds(self.args.min_pages, self.args.max_pages)

    def _log_folder(self, name: str) -> str:
        return join_path(self.args.logs or self.args.output, name)

    def _screening(self) -> Screening:
        model = self.args.model
        judge = (
            HostedModel(model, self._log_folder("model_replies"))
            if model
            else StopWordJudge()
        )
        return Screening(judge, self._bounds(), self.args.decoder)

    def _ocr(self, files: str | DataFrame | None = None) -> HostedOcr:
        files_df = files if isinstance(files, DataFrame) else None
        return HostedOcr(self.args.ocr, self._log_folder("ocr_logs"), files_df)

    def collate(self) -> JobResult:
        """Gather a scraped tree's valid PDFs in one folder, under unique names."""
        return self._job(
            collate.collate_pdfs, self.args.max_files, decoder=self.args.decoder
        )

    def validate(self) -> JobResult:
        """List the PDFs of a tree that collation would reject."""
        return self._job(collate.validate_pdfs, self.args.decoder)

    def split(self) -> JobResult:
        """Copy a folder's PDFs into numbered subsets."""
        return self._job(split.split_into_subsets, self.args.subset_size)

    def sample(self) -> JobResult:
        """Copy a few random PDFs into a trial folder."""
        return self._job(split.copy_trial_sample, self.args.size, self.args.seed)

    def filter(self) -> JobResult:
        """Write the filter manifest of a folder of PDFs."""
        return self._job(
            filtering.build_filter_manifest, self._screening(), self.args.work_list
        )

    def convert(self) -> JobResult:
        """Convert a filter manifest's relevant PDFs, and write the text manifest."""
        return self._job(conversion.build_text_manifest, self._ocr())

    def export(self) -> JobResult:
        """Write a text manifest's paths and texts as the training CSV."""
        return self._job(exports.export_training_text, self.args.columns)

    def clean_markdown(self) -> JobResult:
        """Turn a folder of .md files into text files."""
        return self._job(text_files.clean_markdown_files)

    def clean_mmd(self) -> JobResult:
        """Turn a folder of .mmd files into text files."""
        return self._job(text_files.clean_mmd_files)

    def load_manifests(self) -> JobResult:
        """Load a folder of filter manifest CSV files, quarantining bad records."""
        return self._job(manifest_store.load_manifest_csv)

    def merge(self) -> JobResult:
        """Upsert a filter manifest into a stored one that has a row per path."""
        return self._job(manifest_store.merge_filter_manifests)

    def resume(self) -> JobResult:
        """Complete a text manifest, converting its missing and failed documents."""
        converter = replace(self._ocr(), retry_failed=True)
        source = self._open(self.args.source)
        filter_manifest = self._open(self.args.filter_manifest)
        job = conversion.resume_text_manifest
        return job(self.spark, source, filter_manifest, self.args.output, converter)

    def reclean(self) -> JobResult:
        """Store a text manifest with its Markdown cleaned by the current rules."""
        return self._job(conversion.reclean_text_manifest)

    def inspect(self) -> JobResult:
        """Count a manifest CSV's rows and verdicts, triage its errors, and look up a path."""
        option_names = ("path", "trial", "known_message", "expected_root")
        return self._job(
            inspecting.inspect_manifest_csv,
            **{n: vars(self.args)[n] for n in option_names},
        )

    def ocr_trial(self) -> JobResult:
        """Write a few random relevant rows of a filter manifest, for a trial conversion."""
        return self._job(
            exports.sample_relevant_for_ocr, self.args.rows, self.args.seed
        )

    def work_list(self) -> JobResult:
        """List a folder's PDFs that still lack a real verdict, for filter --work-list."""
        replies = self._open(self.args.replies)
        if not isinstance(replies, DataFrame):
            replies = reply_log_table(self.spark, replies).read()
        source = self._open(self.args.source)
        job = filtering.list_unsettled_files
        return job(
            self.spark,
            source,
            replies,
            self.args.output,
            self._bounds(),
            self.args.decoder,
        )

    def dedupe(self) -> JobResult:
        """List one of a folder's PDFs for each content, for filter --work-list."""
        return self._job(filtering.list_distinct_files, self.args.decoder)

    def corpus(self) -> JobResult:
        """Export a text manifest's relevant documents as continuous text without English."""
        source = self._open(self.args.source)
        filter_manifest = self._open(self.args.filter_manifest)
        return final_corpus.build_corpus(
            self.spark, source, filter_manifest, self.args.output
        )

    def run(self) -> JobResult:
        """Filter, convert, clean and export a folder of PDFs."""
        converter = self._ocr(self._open(self.args.source))
        return self._job(
            end_to_end.folder_to_training_text, self._screening(), converter
        )

    def run_offline(self) -> JobResult:
        """Go from a scraped tree to training text without any service."""
        job = end_to_end.scrape_to_training_text_offline
        return self._job(
            job, self.args.subset_size, self._bounds(), decoder=self.args.decoder
        )

    def remove_braces(self) -> JobResult:
        """Strip brace groups from a folder's text files, in place."""
        return text_files.remove_braces_in_place(self.spark, self.args.folder)

    def query(self) -> JobResult:
        """Run a named query on a data folder of corpus tables, and write its rows as Parquet."""
        query = get_named_queries()[self.args.name]
        query(self.spark, self.args.data_dir).write.parquet(self.args.output)
        result_df = self.spark.read.parquet(self.args.output)
        return JobResult(result_df, {"rows": result_df.count()})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="prosemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str) -> argparse.ArgumentParser:
        method = getattr(_Commands, name)
        help_text = method.__doc__
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(method=method)
        return subparser

    for name, options in _Commands.OPTIONS.items():
        subparser = add_command(name)
        subparser.add_argument("source")
        subparser.add_argument("output")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    add_command("remove_braces").add_argument("folder")
    query_parser = add_command("query")
    query_parser.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument("output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the job and print its report as JSON."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("prosemill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    print(json.dumps(args.method(_Commands(spark, args)).report, indent=1))
