"""A toxicity classifier trained with weak supervision (Ratner et al., 2016).

Lexicon- and regex-based labelling functions vote on every document (``voters``). A generative label model estimates
their accuracies and dependencies from the votes (``label_model``). Its probabilistic labels are used to select features
for a linear classifier and to train it (``classifier``). Only that classifier is used to score the corpus.
"""
