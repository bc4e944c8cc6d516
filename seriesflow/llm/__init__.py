"""Operators that prepare a text corpus for LLM training. See this package's README.md."""

from seriesflow.session import pickle_module_by_value

pickle_module_by_value(__name__)
