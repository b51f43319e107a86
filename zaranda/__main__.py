from zaranda.cli import main

main()
