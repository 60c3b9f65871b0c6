"""Statistical models of demand, spend and workforce."""
