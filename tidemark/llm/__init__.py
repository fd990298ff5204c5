"""Training-data operators over text corpora: tokens, de-duplication, filters, shards, formats."""
