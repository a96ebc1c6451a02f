"""Jobs that prepare text corpora for training language models.

Each module holds one operation on a table of documents (or vectors) and the
query that applies it to a folder of tables; ``queries`` lists none of them, so
import the module whose job you need.  Vocabulary files of public tokenizers are
read from the folder that the caller or ``TOKENIZER_DIR`` names.
"""
