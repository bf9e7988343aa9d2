"""Text corpus preprocessing for language-model training. See README.md in this directory for each operator.

Nothing outside this subpackage depends on it.
"""
