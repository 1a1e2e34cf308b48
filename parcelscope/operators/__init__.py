"""DataFrame-to-DataFrame operators of the valuation study."""
