"""Main text extraction (boilerplate removal) for web pages.

Each page is parsed into a tree of blocks (``dom``), features are computed for every node (``features``), and
gradient-boosted trees (``boosting``) predict the log odds that a node contains main text. The result is the most likely
set of nodes that includes the ancestors of every selected node (``extractor``). If no hand-labelled pages are
available, a model can be trained on synthetic ones (``layouts``).
"""
