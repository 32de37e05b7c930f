"""The ranking pipeline and its variants, composed from the operators."""
