"""Models that impute missing values in the tree register and recommend trees for inspection."""
