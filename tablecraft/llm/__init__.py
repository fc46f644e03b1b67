"""Operators that prepare text for training language models.

On empty input, every operator returns an empty result with its usual schema.

Nothing else in the library depends on this package. It requires ``xxhash`` and ``tokenizers``.
"""
