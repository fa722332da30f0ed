"""DataFrame-to-DataFrame operators: cleaning, trend analyses, account portfolios, reports, draws."""
