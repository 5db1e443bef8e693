"""Preparing text for language-model training: filter, deduplicate, count, pack and store.

Every operator takes and returns DataFrames; ``aspectra.llm.queries`` applies
each of them to a folder of tables.  Nothing else in ``aspectra`` imports this
package.
"""
