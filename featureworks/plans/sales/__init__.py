"""Monthly sales volumes per outlet and article."""
