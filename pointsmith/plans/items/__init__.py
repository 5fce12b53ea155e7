"""Market basket analysis of game items: affinity, frequent itemsets and recommendations."""
