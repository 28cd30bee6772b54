"""Operators for preparing language-model training text, and the jobs built on them.

Each operator takes and returns DataFrames and has a module of its own;
``jobs`` applies them to the tables under a folder.  Nothing outside this
package depends on it.
"""
