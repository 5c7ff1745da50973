"""Jobs that prepare text corpora and crawled pages for training language models."""
