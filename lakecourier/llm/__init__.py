"""Prepare text for training language models: filter, deduplicate, redact, mix and format it.

Per-document operators add a single struct column, named by `output`, to the input DataFrame,
replacing any existing column of that name. Other columns pass through unchanged. Operators that
compare documents read only the columns they specify. Nothing else in the library imports this
package.
"""
