"""Command-line entry point for running a corpus job on a directory of tables."""

import argparse
from collections.abc import Sequence

from ringledger.llm.decontamination import benchmark_contamination
from ringledger.llm.near_duplicates import near_duplicate_groups
from ringledger.llm.packing import packed_pieces
from ringledger.llm.quality_classifier import quality_scores
from ringledger.llm.quality_rules import quality_rule_verdicts
from ringledger.llm.token_counts import document_token_counts
from ringledger.llm.token_files import token_file_index
from ringledger.llm.toxicity import toxicity_scores
from ringledger.llm.url_filter import url_verdicts
from ringledger.llm.warc import archived_pages
from ringledger.session import build_session

_OPTIONS = {
    "folder": "new folder for the files; else scratch space",
    "tokenizer_path": "tokenizer JSON file; else the default one in $TOKENIZER_DIR",
    "warehouse": "folder to store the ledger in; else scratch space",
}
_JOBS = {
    near_duplicate_groups: (),
    benchmark_contamination: (),
    quality_rule_verdicts: ("warehouse",),
    quality_scores: (),
    toxicity_scores: (),
    url_verdicts: (),
    document_token_counts: ("tokenizer_path",),
    token_file_index: ("folder", "tokenizer_path"),
    packed_pieces: ("tokenizer_path",),
    archived_pages: ("folder",),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write or preview its result."""
    parser = argparse.ArgumentParser(
        "ringledger.llm", description="Prepare a training corpus"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job, options in _JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; else it is previewed"
        )
        for option in options:
            subparser.add_argument(
                "--" + option.replace("_", "-"), help=_OPTIONS[option]
            )

    args = vars(parser.parse_args(argv))
    job, output = args.pop("job"), args.pop("output")
    result = job(build_session(), **args)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
