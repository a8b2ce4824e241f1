"""Small models fitted on full tables: Dirichlet priors, clustering, regression and classification."""
