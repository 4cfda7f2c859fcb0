"""DataFrame-to-DataFrame operators of the chart mart."""
