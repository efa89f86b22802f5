"""Operators that prepare text corpora for training language models.

`chat` renders dialogues from each speaker's side, `mixing` draws sources to
target weights, `search` finds exact nearest vectors, `personal` finds
personal data, `pieces` encodes and decodes SentencePiece ids, `urls` filters
web addresses, `language` names a text's language, `shards` cuts balanced
shards, `rules` judges quality, `neardup` groups near-duplicates, `toxicity`
scores toxic texts, `whitening` decorrelates embeddings and `merkle` proves which
rows a dataset holds.

Each operator takes a DataFrame and the names of the columns it reads, and
ignores all other columns. Code that runs inside Python workers travels with the
job, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
