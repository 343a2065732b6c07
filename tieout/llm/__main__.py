"""Command-line entry point for the corpus jobs: ``python -m tieout.llm``."""

from tieout.cli import build_parser, main

if __name__ == "__main__":
    main(
        parser=build_parser(
            ["tieout.llm.jobs"], "Prepare a text corpus for training language models."
        )
    )
