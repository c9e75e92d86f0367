SELECT unnest(['Ada', 'Zoé', 'Ben']) AS manager
