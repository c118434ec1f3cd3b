"""Definitions of source collections, target tables and the mappings between them."""
