"""DataFrame-to-DataFrame building blocks: cleaning, numbering, warehouse tables, pairs, graphs."""
