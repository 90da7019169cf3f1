"""DataFrame -> DataFrame operators that make up the models, reports and audits."""
