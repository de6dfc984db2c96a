"""Statistical models of pay and attrition, fitted on the full dataset using sufficient statistics."""
