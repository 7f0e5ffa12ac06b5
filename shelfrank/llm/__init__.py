"""Text preprocessing for language-model training: filtering, deduplication, decontamination and tokenisation.

Nothing else in the library depends on this subpackage. See ``documents`` for the conventions all operators share.
"""
