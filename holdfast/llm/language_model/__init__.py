"""Text scoring with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a *restaurant*, the tokens that follow it are its
*customers*, and each distinct following word is a *dish*. Every table adds one customer to a parent restaurant
shared by all contexts, which backs off to a uniform base distribution over the vocabulary plus one unknown word.
Seating arrangements are drawn by blocked Gibbs sampling over the whole corpus, and a token's probability is its
predictive probability averaged over the final sweeps.
"""
