"""Jobs of the loan data mart, composed from the operators."""
