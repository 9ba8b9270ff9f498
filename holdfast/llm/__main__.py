"""Run a corpus job from the command line: ``python -m holdfast.llm <job> <data folder> [options]``."""

from holdfast import cli, llm
from holdfast.llm import jobs

if __name__ == "__main__":
    cli.main(parser=cli.build_parser(llm, cli.jobs(jobs)))
